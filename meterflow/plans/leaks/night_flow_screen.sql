WITH flows AS (
    SELECT site_id, sensor, value, timezone(coalesce(time_zone, 'UTC'), timezone('UTC', ts)) AS local_ts
    FROM corrected LEFT JOIN zones USING (site_id) WHERE topic = 'water'
)
SELECT site_id, sensor, local_ts::DATE AS night, count(*) AS readings, min(value) AS min_litres, sum(value) AS litres
FROM flows WHERE hour(local_ts) < 6 GROUP BY ALL HAVING count(*) >= 3 AND min(value) > 0
