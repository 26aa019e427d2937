WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY site_id, topic, sensor ORDER BY ts)
              - row_number() OVER (PARTITION BY site_id, topic, sensor, value + 0.0 ORDER BY ts) AS run
    FROM corrected WHERE topic IN ('electrical', 'hvac', 'thermo')
)
SELECT site_id, topic, sensor, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS readings, value
FROM numbered GROUP BY site_id, topic, sensor, value, run HAVING count(*) >= 6
