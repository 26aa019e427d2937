WITH advances AS (
    SELECT site_id, utility, day - 1 AS day, sum(diff) AS metered FROM differences GROUP BY ALL
), devices AS (
    SELECT site_id, utility, day, sum(value) AS used FROM usable WHERE utility IS NOT NULL AND NOT is_meter GROUP BY ALL
)
SELECT site_id, utility, day, metered, coalesce(used, 0) AS used, round(metered - coalesce(used, 0), 6) AS loss
FROM advances FULL JOIN devices USING (site_id, utility, day)
