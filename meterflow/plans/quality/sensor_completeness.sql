WITH slotted AS (
    SELECT *, if(isfinite(value), (epoch_us(ts) - epoch_us(day::TIMESTAMP)) // step, NULL) AS slot
    FROM readings JOIN intervals USING (site_id)
    WHERE topic IN ('electrical', 'hvac', 'thermo', 'water') AND sensor IS NOT NULL AND ts IS NOT NULL
)
SELECT site_id, topic, sensor, day, ceil(86400e6 / step)::BIGINT AS expected_slots,
       count(DISTINCT slot) AS filled_slots,
       count(*) - count(slot) AS unusable_rows, count(slot) - count(DISTINCT slot) AS surplus_rows
FROM slotted GROUP BY ALL
