WITH usual AS (
    SELECT site_id, topic, sensor, list(value ORDER BY value)[(count(*) + 19) // 20] AS usual_low,
           list(value ORDER BY value)[(19 * count(*) + 19) // 20] AS usual_high
    FROM usable WHERE topic IN ('electrical', 'hvac', 'thermo', 'water') GROUP BY ALL HAVING count(*) >= 20
)
SELECT site_id, topic, seq, sensor, ts, value, usual_low, usual_high
FROM usable JOIN usual USING (site_id, topic, sensor)
WHERE value - usual_high > usual_high - usual_low + 0.000001 OR usual_low - value > usual_high - usual_low + 0.000001
