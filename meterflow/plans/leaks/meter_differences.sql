SELECT site_id, topic, seq, sensor, ts, value, diff FROM differences
