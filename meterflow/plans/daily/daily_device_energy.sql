SELECT site_id, sensor, day, sum(value) AS energy_wh, count(*) AS readings FROM usable
WHERE topic = 'electrical' AND sensor IN ('MiAC1', 'MiAC2') OR topic = 'hvac' AND sensor IN ('HVAC1', 'HVAC2')
GROUP BY ALL
