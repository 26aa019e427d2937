SELECT site_id, utility, timezone(coalesce(time_zone, 'UTC'), timezone('UTC', ts))::DATE AS local_day,
       sum(value) AS total, count(*) AS readings
FROM usable LEFT JOIN zones USING (site_id) WHERE utility IS NOT NULL AND NOT is_meter
GROUP BY ALL
