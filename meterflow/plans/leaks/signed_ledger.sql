SELECT site_id, topic, seq, utility, sensor, day,
       CASE WHEN value = 0 THEN 0 WHEN is_meter THEN value ELSE -value END AS amount, status = 'on_time' AS counted
FROM classified WHERE utility IS NOT NULL
