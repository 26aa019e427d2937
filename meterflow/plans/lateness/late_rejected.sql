SELECT r.site_id, c.tier, c.path, r.day::TIMESTAMP AS ts, arg_max(r.value, r.seq) AS value
FROM classified r JOIN series_catalog c ON c.topic = r.topic AND coalesce(c.sensor, r.sensor) = r.sensor
WHERE c.derivation = 'late' AND r.clock >= r.day + 1 + c.lateness_days
GROUP BY ALL
