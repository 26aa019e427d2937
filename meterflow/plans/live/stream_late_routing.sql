SELECT site_id, topic, seq, sensor, ts, value, clock, status FROM classified WHERE status <> 'on_time'
