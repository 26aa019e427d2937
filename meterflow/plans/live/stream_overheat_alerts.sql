WITH kept AS (
    SELECT site_id, sensor, ts, value FROM usable WHERE topic = 'thermo' AND value BETWEEN 12 AND 35
    QUALIFY coalesce(ts > max(ts) OVER (PARTITION BY site_id, sensor ORDER BY seq
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
), switches AS (
    SELECT * FROM kept WHERE value >= 28 OR value <= 26
    QUALIFY (value >= 28) <> lag(value >= 28, 1, false) OVER (PARTITION BY site_id, sensor ORDER BY ts)
), alerts AS (
    SELECT site_id, sensor, ts AS opened_at, lead(ts) OVER (PARTITION BY site_id, sensor ORDER BY ts) AS cleared_at
    FROM switches QUALIFY value >= 28
)
SELECT site_id, sensor, opened_at, cleared_at, count(*) AS readings, max(value) AS peak_c
FROM alerts JOIN kept USING (site_id, sensor)
WHERE ts >= opened_at AND (cleared_at IS NULL OR ts < cleared_at)
GROUP BY ALL
