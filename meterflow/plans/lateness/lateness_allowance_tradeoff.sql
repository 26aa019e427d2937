WITH trials AS (
    SELECT *, coalesce(clock >= day + 1 + allowed_days, false) AS is_rejected,
           status <> 'on_time' AND NOT is_rejected AS is_accepted
    FROM (SELECT *, unnest([0, 1, 2, 3, 5, 7, 10, 14]) AS allowed_days FROM classified)
)
SELECT topic, allowed_days, count(*) AS readings, count(*) FILTER (is_accepted) AS late_accepted,
       count(*) FILTER (is_rejected) AS rejected, count(DISTINCT (site_id, day)) FILTER (is_accepted) AS revised_days
FROM trials GROUP BY ALL
