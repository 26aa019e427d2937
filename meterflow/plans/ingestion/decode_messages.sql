SELECT site_id, topic, seq, sensor, ts, value FROM decoded
