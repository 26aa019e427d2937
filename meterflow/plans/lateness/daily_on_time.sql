SELECT site_id, topic, sensor, day, sum(value) AS total, count(*) AS readings
FROM classified WHERE status = 'on_time' GROUP BY ALL
