SELECT site_id, topic, seq, sensor, day::TIMESTAMP AS ts, value FROM usable
