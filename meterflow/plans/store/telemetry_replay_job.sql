SELECT site_id, tier, path, ts, value FROM derived_points
