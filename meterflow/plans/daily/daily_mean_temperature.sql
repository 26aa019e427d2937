SELECT site_id, sensor, day, avg(value) AS mean_c, count(*) AS readings FROM usable
WHERE topic = 'thermo' AND sensor IN ('TH1', 'TH2')
GROUP BY ALL
