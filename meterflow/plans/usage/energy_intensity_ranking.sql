WITH buildings AS (
    SELECT site_id, building_type, median(energy) / floor_area_m2 AS wh_per_m2
    FROM (SELECT site_id, day, sum(value) AS energy FROM usable WHERE topic IN ('electrical', 'hvac') GROUP BY ALL)
    JOIN sites USING (site_id)
    WHERE building_type IS NOT NULL AND isfinite(floor_area_m2) AND floor_area_m2 > 0
    GROUP BY site_id, building_type, floor_area_m2
)
SELECT *, count(*) OVER same_type AS peers, median(wh_per_m2) OVER same_type AS peer_median,
       rank() OVER (same_type ORDER BY round(wh_per_m2, 6) DESC) AS type_rank
FROM buildings WINDOW same_type AS (PARTITION BY building_type)
