WITH neighbours AS (
    SELECT site_id, topic, sensor,
           lag(ts) OVER (PARTITION BY site_id, topic, sensor ORDER BY ts) AS gap_start, ts AS gap_end
    FROM corrected WHERE topic IN ('electrical', 'hvac', 'thermo', 'water')
)
SELECT neighbours.*, (epoch_us(gap_end) - epoch_us(gap_start) - 1) // step AS missed
FROM neighbours JOIN intervals USING (site_id)
WHERE epoch_us(gap_end) - epoch_us(gap_start) > 2 * step
