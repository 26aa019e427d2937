WITH held AS (
    SELECT *, least(lead(ts) OVER (PARTITION BY site_id, sensor ORDER BY ts), ts + INTERVAL 2 HOUR) AS finish
    FROM temperatures
), pieces AS (
    SELECT site_id, sensor, value, held_on AS day,
           (epoch_us(least(finish, held_on + 1)) - epoch_us(greatest(ts, held_on))) / 3600e6 AS hours
    FROM (SELECT *, unnest([day, day + 1]) AS held_on FROM held)
)
SELECT site_id, sensor, day, sum(hours) AS covered_hours, sum(hours * value) / sum(hours) AS mean_c,
       sum(hours * greatest(value - 26, 0)) AS degree_hours
FROM pieces WHERE hours > 0 GROUP BY ALL
