SELECT site_id, topic, sensor,
       (SELECT min(path) FROM series_catalog c WHERE tier = 'raw' AND c.topic = u.topic AND c.sensor IS NULL)
           AS stored_as,
       topic IN (SELECT topic FROM series_inputs WHERE derivation = 'balance') AS in_balance,
       count(*) AS readings, sum(value) AS total, min(ts) AS first_ts, max(ts) AS last_ts
FROM usable u
WHERE topic IN (SELECT topic FROM series_inputs)
  AND NOT EXISTS (
      FROM series_catalog c WHERE tier = 'raw' AND c.topic = u.topic AND coalesce(c.sensor, series) = u.sensor
  )
GROUP BY site_id, topic, sensor
