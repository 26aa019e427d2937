SELECT site_id, topic, sensor, day, count(*) AS readings, sum(value) AS total,
       min(value) AS min_value, max(value) AS max_value, max(received_at) AS last_received_at
FROM usable GROUP BY ALL
