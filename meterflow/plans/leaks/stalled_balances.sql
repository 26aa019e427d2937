WITH days AS (
    SELECT DISTINCT site_id, utility, day FROM usable WHERE utility IS NOT NULL
), progress AS (
    SELECT *
    FROM (
        SELECT DISTINCT site_id, utility,
               unnest(if(utility = 'energy', ['totalenergy', 'electrical', 'hvac'], ['totalwater', 'water'])) AS topic
        FROM days
    )
    LEFT JOIN (SELECT site_id, topic, max(ts) AS reached FROM usable GROUP BY ALL) USING (site_id, topic)
), waiting AS (
    SELECT site_id, utility, day FROM days JOIN progress USING (site_id, utility)
    GROUP BY ALL HAVING count(*) FILTER (reached >= day + 1) BETWEEN 1 AND count(*) - 1
), slowest AS (
    SELECT * FROM progress
    QUALIFY row_number() OVER (PARTITION BY site_id, utility ORDER BY reached NULLS FIRST, topic) = 1
)
SELECT site_id, utility, topic AS slowest_topic, reached AS slowest_ts,
       count(*) AS waiting_days, min(day) AS first_waiting_day
FROM waiting JOIN slowest USING (site_id, utility) GROUP BY ALL
