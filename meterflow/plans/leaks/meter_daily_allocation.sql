WITH spans AS (
    SELECT site_id, topic, sensor, lag(ts) OVER meter AS start, ts AS finish,
           value < lag(value) OVER meter AS was_reset,
           if(was_reset, value, value - lag(value) OVER meter) AS used
    FROM corrected WHERE is_meter
    WINDOW meter AS (PARTITION BY site_id, topic, sensor ORDER BY ts)
), pieces AS (
    SELECT *, start::DATE + days_on::INT AS day,
           epoch_us(least(finish, day + 1)) - epoch_us(greatest(start, day)) AS overlap
    FROM (SELECT *, unnest(range(8)) AS days_on FROM spans WHERE finish <= start + INTERVAL 7 DAY)
)
SELECT site_id, topic, sensor, day, sum(used * overlap / (epoch_us(finish) - epoch_us(start))) AS allocated,
       sum(overlap) / 3600e6 AS covered_hours, bool_or(was_reset) AS had_reset
FROM pieces WHERE overlap > 0 GROUP BY ALL
