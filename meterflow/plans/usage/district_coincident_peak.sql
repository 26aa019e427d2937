WITH hours AS (
    SELECT coalesce(district, '(none)') AS district, site_id, day, date_trunc('hour', ts) AS hour_start,
           sum(value) AS energy
    FROM usable LEFT JOIN sites USING (site_id) WHERE topic IN ('electrical', 'hvac') GROUP BY ALL
), peaks AS (
    SELECT district, day, hour_start AS peak_hour, sum(energy) AS peak_wh FROM hours GROUP BY district, day, hour_start
    QUALIFY row_number() OVER (PARTITION BY district, day ORDER BY round(peak_wh, 4) DESC, hour_start) = 1
), own_peaks AS (
    SELECT district, day, sum(peak) AS site_peaks_wh, count(*) AS sites
    FROM (SELECT district, day, site_id, max(energy) AS peak FROM hours GROUP BY ALL) GROUP BY ALL
)
SELECT * FROM peaks JOIN own_peaks USING (district, day)
