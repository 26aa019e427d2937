WITH paired AS (
    SELECT *, lag(ts) OVER meter AS previous_ts,
           max(ts) OVER (meter ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_ts
    FROM differences WINDOW meter AS (PARTITION BY site_id, topic, sensor ORDER BY seq)
)
SELECT site_id, topic, seq, sensor, ts, value, diff,
       CASE WHEN previous_ts IS NULL THEN 'first_reading'
            WHEN ts = previous_ts THEN 'resent'
            WHEN ts < previous_ts OR previous_ts < newest_ts THEN 'out_of_order'
            WHEN diff < 0 THEN 'reset'
            WHEN ts > previous_ts + INTERVAL 1 DAY THEN 'missed_days'
            WHEN ts <> day::TIMESTAMP OR previous_ts <> (day - 1)::TIMESTAMP THEN 'off_midnight' END AS fault
FROM paired WHERE fault IS NOT NULL
