SELECT site_id, utility, day, dropped_readings, balance AS published, restated
FROM (
    SELECT site_id, utility, day, count(*) FILTER (status <> 'on_time') AS dropped_readings,
           sum(if(is_meter, value, -value)) AS restated
    FROM classified WHERE utility IS NOT NULL GROUP BY ALL
)
LEFT JOIN leak_balances USING (site_id, utility, day)
WHERE dropped_readings > 0
