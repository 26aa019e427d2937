WITH earlier AS (
    SELECT site_id, path, ts, arg_max(value, (batch_id, seq)) AS old_value
    FROM writes WHERE written_at <= TIMESTAMP '2024-04-04' GROUP BY ALL
)
SELECT site_id, path, ts, if(old_value IS NULL, 'added', 'revised') AS change_type, old_value, value AS new_value
FROM stored_points LEFT JOIN earlier USING (site_id, path, ts)
WHERE old_value IS DISTINCT FROM value
