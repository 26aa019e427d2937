SELECT u.site_id, c.tier, c.path, u.ts, u.value, u.seq
FROM usable u JOIN series_catalog c ON c.topic = u.topic AND coalesce(c.sensor, u.sensor) = u.sensor
WHERE c.derivation = 'copy'
