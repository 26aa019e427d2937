WITH hours AS (
    SELECT site_id, date_trunc('hour', timezone(coalesce(time_zone, 'UTC'), timezone('UTC', ts))) AS local_ts,
           sum(value) AS energy
    FROM usable LEFT JOIN zones USING (site_id) WHERE topic IN ('electrical', 'hvac') GROUP BY ALL
)
SELECT site_id, isodow(local_ts)::INT AS iso_weekday, hour(local_ts)::INT AS local_hour, count(*) AS days,
       avg(energy) AS mean_wh, median(energy) AS median_wh, max(energy) AS max_wh
FROM hours GROUP BY ALL
