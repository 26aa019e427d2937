WITH RECURSIVE remaining AS (
    SELECT site_id, topic, sensor, value, 0 AS pass FROM usable WHERE topic IN ('electrical', 'hvac', 'thermo')
    UNION ALL
    SELECT site_id, topic, sensor, value, pass + 1 FROM remaining WHERE pass < 10
    WINDOW one_sensor AS (PARTITION BY site_id, topic, sensor)
    QUALIFY abs(value - avg(value) OVER one_sensor) <= 3 * stddev_pop(value) OVER one_sensor + 0.000001
), passes AS (
    SELECT site_id, topic, sensor, pass, count(*) AS size, avg(value) AS mean,
           if(min(value) = max(value), 0, stddev_pop(value)) AS scatter
    FROM remaining GROUP BY ALL
)
SELECT site_id, topic, sensor, (count(DISTINCT size) - 1)::INT AS rounds, min(size) AS kept,
       max(size) - min(size) AS discarded, arg_max(mean, pass) AS baseline, arg_max(scatter, pass) AS deviation
FROM passes GROUP BY ALL
