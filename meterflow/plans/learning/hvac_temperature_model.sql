WITH samples AS (
    SELECT site_id, date_trunc('hour', ts) AS hour_start, sum(value) FILTER (topic = 'hvac') AS y,
           avg(value) FILTER (topic = 'thermo' AND value BETWEEN 12 AND 35) AS x
    FROM usable GROUP BY ALL HAVING x IS NOT NULL AND y IS NOT NULL
), fits AS (
    SELECT site_id, count(*) AS train_hours, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM samples WHERE hour_start < TIMESTAMP '2024-03-25'
    GROUP BY ALL HAVING count(*) >= 24 AND max(x) - min(x) > 0.001
)
SELECT fits.*, count(y) AS test_hours, sum(y) AS actual_wh, sum(slope * x + intercept) AS expected_wh
FROM fits LEFT JOIN (SELECT * FROM samples WHERE hour_start >= TIMESTAMP '2024-03-25') USING (site_id)
GROUP BY ALL
