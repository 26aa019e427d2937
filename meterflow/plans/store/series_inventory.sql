WITH declared AS (
    SELECT site_id, unnest((SELECT list(path) FROM series_catalog)) AS path, true AS is_declared FROM sites
), written AS (
    SELECT site_id, path, count(DISTINCT ts) AS points, min(ts) AS first_ts, max(ts) AS last_ts FROM writes GROUP BY ALL
)
SELECT site_id, path,
       CASE WHEN is_declared IS NULL THEN 'undeclared' WHEN points IS NULL THEN 'empty' ELSE 'active' END AS status,
       unit, coalesce(points, 0) AS points, first_ts, last_ts
FROM declared FULL JOIN written USING (site_id, path) LEFT JOIN series_catalog USING (path)
