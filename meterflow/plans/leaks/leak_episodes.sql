WITH leaking AS (
    SELECT *, day - (row_number() OVER (PARTITION BY site_id, utility ORDER BY day))::INT AS run
    FROM daily_losses WHERE metered - used > metered / 4 + 0.000001
)
SELECT site_id, utility, min(day) AS first_day, max(day) AS last_day, count(*) AS days, sum(metered - used) AS loss
FROM leaking GROUP BY site_id, utility, run HAVING count(*) >= 2
