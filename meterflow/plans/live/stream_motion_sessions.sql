WITH events AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY site_id ORDER BY ts, seq) + INTERVAL 30 MINUTE, true) AS opens
    FROM timely WHERE topic = 'motion' AND value > 0
)
SELECT site_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS events, sum(value) AS motion
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY site_id ORDER BY ts, seq) AS number FROM events)
GROUP BY site_id, number
