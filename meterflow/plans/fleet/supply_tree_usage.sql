WITH RECURSIVE reaches AS (
    SELECT site_id, site_id AS upstream, fed_by_site_id AS link FROM sites
    UNION
    SELECT r.site_id, s.site_id, s.fed_by_site_id FROM reaches r JOIN sites s ON s.site_id = r.link
), own AS (
    SELECT s.site_id, coalesce(sum(u.value), 0) AS own_wh
    FROM sites s LEFT JOIN usable u ON u.site_id = s.site_id AND u.topic IN ('electrical', 'hvac') GROUP BY ALL
), sources AS (
    SELECT site_id, max(upstream) FILTER (link IS NULL OR link NOT IN (SELECT site_id FROM sites)) AS root_site_id,
           count(*) - 1 AS links
    FROM reaches GROUP BY site_id
), trees AS (
    SELECT upstream AS site_id, count(*) - 1 AS downstream_sites, sum(own_wh) AS tree_wh
    FROM reaches JOIN own USING (site_id) GROUP BY upstream
)
SELECT site_id, root_site_id, if(root_site_id IS NULL, NULL, links)::INT AS depth, downstream_sites, own_wh, tree_wh
FROM sources JOIN trees USING (site_id) JOIN own USING (site_id)
