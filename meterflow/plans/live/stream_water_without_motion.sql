SELECT site_id, seq, sensor, ts, value AS litres FROM timely d
WHERE topic = 'water' AND value > 0.5 AND NOT EXISTS (
    SELECT 1 FROM timely e
    WHERE e.topic = 'motion' AND e.value > 0 AND e.site_id = d.site_id
      AND e.ts BETWEEN d.ts - INTERVAL 60 MINUTE AND d.ts + INTERVAL 60 MINUTE
)
