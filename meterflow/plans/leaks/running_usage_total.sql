SELECT site_id, topic, seq, sensor, ts,
       sum(value) OVER (PARTITION BY site_id, topic, sensor ORDER BY seq) AS running_total
FROM usable WHERE topic IN ('electrical', 'hvac', 'water')
