WITH RECURSIVE dark AS MATERIALIZED (
    SELECT site_id, day, fed_by_site_id
    FROM (
        SELECT site_id, unnest(generate_series(first_day + 1, last_day - 1, INTERVAL 1 DAY))::DATE AS day
        FROM (SELECT site_id, min(received_at)::DATE AS first_day, max(received_at)::DATE AS last_day
              FROM readings GROUP BY ALL)
    )
    JOIN sites USING (site_id) ANTI JOIN readings USING (site_id, day)
), walks AS (
    SELECT site_id, day, site_id AS reached, fed_by_site_id AS link FROM dark
    UNION
    SELECT w.site_id, w.day, d.site_id, d.fed_by_site_id
    FROM walks w JOIN dark d ON d.site_id = w.link AND d.day = w.day
)
SELECT w.site_id, w.day, max(w.reached) FILTER (d.site_id IS NULL) AS origin_site_id,
       if(origin_site_id IS NULL, NULL, count(*) - 1)::INT AS hops
FROM walks w LEFT JOIN dark d ON d.site_id = w.link AND d.day = w.day
GROUP BY w.site_id, w.day
