SELECT site_id, day, sum(value) AS motion, count(*) AS readings, min(ts) AS first_ts, max(ts) AS last_ts
FROM usable WHERE topic = 'motion' GROUP BY ALL
