SELECT site_id, path, time_bucket(INTERVAL 6 HOUR, ts) AS bucket_start, count(*) AS points,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       arg_min(value, ts) AS open_value, arg_max(value, ts) AS close_value
FROM (SELECT site_id, path, ts, arg_max(value, (batch_id, seq)) AS value FROM writes WHERE tier = 'raw' GROUP BY ALL)
WHERE ts < TIMESTAMP '2024-04-05' AND isfinite(value)
GROUP BY ALL
