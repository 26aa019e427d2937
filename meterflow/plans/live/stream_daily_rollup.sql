SELECT site_id, topic, sensor, day, if(topic = 'thermo', avg(value), sum(value)) AS value, count(*) AS readings
FROM classified
WHERE topic IN ('electrical', 'hvac', 'motion', 'thermo') AND status = 'on_time' AND progress >= day + 1
GROUP BY site_id, topic, sensor, day
