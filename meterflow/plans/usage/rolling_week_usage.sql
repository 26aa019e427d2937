WITH days AS (
    SELECT site_id, utility, day, sum(value) AS total
    FROM usable WHERE utility IS NOT NULL AND NOT is_meter GROUP BY ALL
)
SELECT site_id, utility, d.day, any_value(d.total) AS day_total,
       sum(e.total) FILTER (d.day - e.day <= 6) AS week_total, count(*) FILTER (d.day - e.day <= 6) AS days_present,
       sum(e.total) FILTER (d.day - e.day >= 7) AS previous_week_total
FROM days d JOIN days e USING (site_id, utility)
WHERE d.day - e.day BETWEEN 0 AND 13
GROUP BY ALL
