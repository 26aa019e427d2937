WITH progress AS (
    SELECT site_id, topic, max(ts) AS reached FROM decoded GROUP BY ALL
), held_back AS (
    SELECT d.site_id, d.path, d.ts
    FROM derived_points d JOIN series_inputs i USING (path) LEFT JOIN progress p USING (site_id, topic)
    WHERE d.derivation IN ('sum', 'mean', 'balance') AND (p.reached IS NULL OR p.reached < d.ts + INTERVAL 1 DAY)
)
SELECT site_id, path, ts, value FROM derived_points ANTI JOIN held_back USING (site_id, path, ts)
