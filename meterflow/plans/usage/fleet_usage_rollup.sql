WITH labelled AS (
    SELECT site_id, utility, value, date_trunc('week', day)::DATE AS week_start,
           coalesce(district, '(none)') AS site_district, coalesce(building_type, '(none)') AS site_type,
           unnest(['district_type', 'district', 'type', 'fleet']) AS grain
    FROM usable LEFT JOIN sites USING (site_id) WHERE utility IS NOT NULL AND NOT is_meter
)
SELECT utility, week_start, grain, if(grain LIKE 'district%', site_district, '(all)') AS district,
       if(grain LIKE '%type', site_type, '(all)') AS building_type,
       sum(value) AS total, count(*) AS readings, count(DISTINCT site_id) AS sites
FROM labelled GROUP BY ALL
