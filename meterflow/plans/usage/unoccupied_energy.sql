WITH events AS (
    SELECT DISTINCT site_id, ts FROM usable WHERE topic = 'motion' AND value > 0
), marked AS (
    SELECT r.*, e.ts IS NULL OR e.ts < r.ts - INTERVAL 2 HOUR AS unoccupied
    FROM usable r ASOF LEFT JOIN events e ON e.site_id = r.site_id AND e.ts <= r.ts
    WHERE r.topic IN ('electrical', 'hvac') AND r.site_id IN (SELECT site_id FROM events)
)
SELECT site_id, topic, day, sum(value) AS total_wh, coalesce(sum(value) FILTER (unoccupied), 0) AS unoccupied_wh,
       count(*) FILTER (unoccupied) AS unoccupied_readings
FROM marked GROUP BY ALL
