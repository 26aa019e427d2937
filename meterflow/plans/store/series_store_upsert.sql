SELECT site_id, path, ts, tier, value, batch_id, writes FROM stored_points
