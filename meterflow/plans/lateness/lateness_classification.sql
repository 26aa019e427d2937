SELECT site_id, topic, seq, sensor, ts, day, clock, status FROM classified
