WITH audited AS (
    SELECT path, derivation, 'root.raw.' || category || '.' || series || '.value' AS raw_path
    FROM series_catalog WHERE derivation IN ('sum', 'mean')
), totals AS (
    SELECT site_id, path, ts::DATE AS day, value AS stored_value
    FROM stored_points JOIN audited USING (path) WHERE isfinite(value) AND ts = ts::DATE::TIMESTAMP
), recomputed AS (
    SELECT site_id, a.path, ts::DATE AS day, if(derivation = 'sum', sum(value), avg(value)) AS raw_value
    FROM stored_points p JOIN audited a ON p.path = a.raw_path WHERE isfinite(value)
    GROUP BY site_id, a.path, day, derivation
)
SELECT site_id, path, day,
       CASE WHEN stored_value IS NULL THEN 'no_total'
            WHEN raw_value IS NULL THEN 'no_raw'
            ELSE 'differs' END AS finding,
       stored_value, raw_value
FROM totals FULL JOIN recomputed USING (site_id, path, day)
WHERE coalesce(abs(stored_value - raw_value) > 0.00005, true)
