SELECT site_id, topic, seq, sensor, ts, value FROM usable r
WHERE NOT EXISTS (
    SELECT 1 FROM usable e
    WHERE e.site_id = r.site_id AND e.topic = r.topic AND e.sensor = r.sensor AND e.ts = r.ts AND e.value = r.value
      AND e.seq < r.seq AND e.received_at >= r.received_at - INTERVAL 24 HOUR
)
