WITH stored AS (
    SELECT site_id, path, ts, arg_max(value, (batch_id, seq)) AS value FROM writes WHERE tier = 'raw' GROUP BY ALL
), streamed AS (
    SELECT site_id, path, ts, value FROM derived_points WHERE tier = 'raw'
)
SELECT site_id, path, ts, coalesce(streamed.value, stored.value) AS value,
       if(streamed.value IS NULL, 'store', 'stream') AS origin
FROM stored FULL JOIN streamed USING (site_id, path, ts)
