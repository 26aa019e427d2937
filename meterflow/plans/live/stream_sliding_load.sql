SELECT site_id, date_trunc('hour', ts) - to_hours(hours_back) AS window_start,
       sum(value) AS energy_wh, count(*) AS readings, max(value) AS max_reading_wh
FROM (SELECT *, unnest(range(4)) AS hours_back FROM timely WHERE topic IN ('electrical', 'hvac'))
GROUP BY ALL
