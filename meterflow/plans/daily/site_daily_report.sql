SELECT site_id, day, district, building_type,
       sum(value) FILTER (topic = 'electrical') AS electrical_wh,
       sum(value) FILTER (topic = 'hvac') AS hvac_wh,
       sum(value) FILTER (topic = 'water') AS water_litres,
       sum(value) FILTER (topic = 'motion') AS motion,
       avg(value) FILTER (topic = 'thermo') AS mean_c,
       arg_max(value, (ts, seq)) FILTER (topic = 'totalenergy') AS energy_meter,
       arg_max(value, (ts, seq)) FILTER (topic = 'totalwater') AS water_meter
FROM usable LEFT JOIN sites USING (site_id)
WHERE utility IS NOT NULL OR topic IN ('motion', 'thermo')
GROUP BY ALL
