SELECT site_id, topic, sensor, max(ts) AS last_ts, arg_max(value, (ts, seq)) AS last_value, count(*) AS readings,
       max(received_at) AS last_received_at,
       max(received_at) < (SELECT max(received_at) FROM usable) - INTERVAL 48 HOUR AS silent
FROM usable GROUP BY site_id, topic, sensor
