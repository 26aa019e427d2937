WITH recomputed AS (
    SELECT u.site_id, c.path, u.day::TIMESTAMP AS ts, if(c.derivation = 'sum', sum(u.value), avg(u.value)) AS value
    FROM usable u JOIN series_catalog c ON c.topic = u.topic AND coalesce(c.sensor, u.sensor) = u.sensor
    WHERE c.derivation IN ('sum', 'mean')
    GROUP BY u.site_id, c.path, u.day, c.derivation
), stored AS (
    SELECT site_id, path, ts, arg_max(value, (batch_id, seq)) AS value FROM writes WHERE tier = 'processed' GROUP BY ALL
)
SELECT site_id, path, ts, coalesce(r.value, s.value) AS value, s.value AS old_value,
       CASE WHEN s.value IS NULL THEN 'inserted' WHEN r.value IS NULL THEN 'kept' ELSE 'replaced' END AS action
FROM recomputed r FULL JOIN stored s USING (site_id, path, ts)
