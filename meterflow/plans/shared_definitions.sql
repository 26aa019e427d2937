-- Definitions that the queries' SQL builds on. Times are taken apart in UTC, whatever the session's zone.
WITH
readings AS (
    SELECT site_id, topic, seq, sensor, timezone('UTC', ts) AS ts, value,
           timezone('UTC', received_at) AS received_at, timezone('UTC', ts)::DATE AS day,
           CASE WHEN topic IN ('totalenergy', 'electrical', 'hvac') THEN 'energy'
                WHEN topic IN ('totalwater', 'water') THEN 'water' END AS utility,
           topic IN ('totalenergy', 'totalwater') AS is_meter
    FROM sensor_readings
),
usable AS (
    SELECT * FROM readings WHERE sensor IS NOT NULL AND ts IS NOT NULL AND isfinite(value)
),
timely AS (
    SELECT * FROM usable WHERE ts BETWEEN received_at - INTERVAL 72 HOUR AND received_at + INTERVAL 72 HOUR
),
-- One reading per sensor and time: the last to arrive.
corrected AS (
    SELECT * FROM usable QUALIFY seq = max(seq) OVER (PARTITION BY site_id, topic, sensor, ts)
),
temperatures AS (
    SELECT * FROM usable WHERE topic = 'thermo' AND value BETWEEN 12 AND 35
    QUALIFY seq = max(seq) OVER (PARTITION BY site_id, sensor, ts)
),
classified AS (
    SELECT *, CASE WHEN clock IS NULL OR clock < day + 1 THEN 'on_time'
                   WHEN topic = 'water' AND clock < day + 4 THEN 'late_accepted'
                   ELSE 'rejected' END AS status
    FROM (
        SELECT *, max(ts) OVER (PARTITION BY site_id, topic) AS progress,
               max(ts) OVER (PARTITION BY site_id, topic ORDER BY seq
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
        FROM usable
    )
),
differences AS (
    SELECT *, value - lag(value, 1, 0) OVER (PARTITION BY site_id, topic, sensor ORDER BY seq) AS diff
    FROM usable WHERE is_meter
),
leak_balances AS (
    SELECT site_id, utility, day, metered, used, metered - used AS balance,
           (SELECT count(DISTINCT u.topic) FROM usable u
            WHERE u.site_id = d.site_id AND u.utility = d.utility AND u.ts >= d.day + 1)
               = if(utility = 'energy', 3, 2) AS closed
    FROM (
        SELECT site_id, utility, day, coalesce(sum(value) FILTER (is_meter), 0) AS metered,
               coalesce(sum(value) FILTER (NOT is_meter), 0) AS used
        FROM classified WHERE utility IS NOT NULL AND status = 'on_time' GROUP BY ALL
    ) d
),
-- Midnight-to-midnight meter rises beside the devices' use.
daily_losses AS (
    SELECT *
    FROM (
        SELECT a.site_id, a.utility, a.day, sum(b.value - a.value) AS metered
        FROM corrected a JOIN corrected b USING (site_id, topic, sensor)
        WHERE a.is_meter AND a.ts = a.day::TIMESTAMP AND b.ts = a.ts + INTERVAL 1 DAY AND b.value >= a.value
        GROUP BY ALL
    )
    JOIN (SELECT site_id, utility, day, sum(value) AS used FROM usable WHERE NOT is_meter GROUP BY ALL)
        USING (site_id, utility, day)
    WHERE metered > 0
),
zones AS (
    SELECT site_id, time_zone FROM sites
    WHERE time_zone IN (SELECT name FROM pg_timezone_names()) AND time_zone NOT LIKE 'SystemV/%'
      -- Most three-letter names are mere abbreviations; these are IANA zones.
      AND (length(time_zone) <> 3
           OR time_zone IN ('CET', 'EET', 'EST', 'HST', 'MET', 'MST', 'PRC', 'ROC', 'ROK', 'WET'))
),
intervals AS (
    SELECT site_id, if(interval_minutes > 0, interval_minutes, 30)::BIGINT * 60000000 AS step
    FROM (SELECT DISTINCT site_id FROM sensor_readings) LEFT JOIN sites USING (site_id)
),
subscribed AS (
    SELECT * FROM sensor_messages
    WHERE topic IN ('sensors.electrical', 'sensors.hvac', 'sensors.motion', 'sensors.thermo',
                    'sensors.totalenergy', 'sensors.totalwater', 'sensors.water')
),
judged_messages AS (
    SELECT site_id, topic, seq, payload, received_at, part.name AS sensor,
           try_strptime(part.time, '%Y-%m-%d %H:%M') AS ts, try_cast(part.number AS DOUBLE) AS value,
           CASE WHEN coalesce(part.name, '') = '' THEN 'no_match'
                WHEN strftime(ts, '%Y-%m-%d %H:%M') IS DISTINCT FROM part.time THEN 'bad_time'
                WHEN NOT regexp_full_match(part.number, '-?([0-9]+\.?[0-9]*|\.[0-9]+)')
                     OR NOT coalesce(isfinite(value), false) THEN 'bad_value' END AS reason
    FROM (
        SELECT DISTINCT site_id, topic, seq, payload, timezone('UTC', received_at) AS received_at,
               regexp_extract(payload, '\(''([A-Za-z0-9_]+)'', ''([0-9 :-]+)'', ([0-9.-]+)\)',
                              ['name', 'time', 'number']) AS part
        FROM subscribed
    )
),
decoded AS (
    SELECT site_id, topic[9:] AS topic, seq, sensor, ts, value FROM judged_messages WHERE reason IS NULL
),
decoded_in_order AS (
    SELECT *, ts::DATE AS day,
           value - lag(value, 1, 0) OVER (PARTITION BY site_id, topic, sensor ORDER BY seq) AS diff,
           coalesce(max(ts) OVER (PARTITION BY site_id, topic ORDER BY seq
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), ts) AS clock
    FROM decoded
),
series_inputs AS (
    SELECT path, tier, derivation, lateness_days, topic, sensor AS only_sensor, 1 AS sign FROM series_catalog
    UNION ALL
    SELECT path, tier, derivation, lateness_days, unnest(minus_topics), NULL, -1 FROM series_catalog
),
series_readings AS (
    SELECT *, clock < day + 1 AS on_time, clock >= day + 1 + lateness_days AS rejected
    FROM decoded_in_order JOIN series_inputs USING (topic)
    WHERE only_sensor IS NULL OR only_sensor = sensor
),
-- Every series of the catalog, computed from the message log, unfinished days included.
derived_points AS (
    SELECT site_id, tier, path, derivation, ts, arg_max(if(derivation = 'diff', diff, value), seq) AS value
    FROM series_readings WHERE derivation IN ('copy', 'diff') GROUP BY ALL
    UNION ALL
    SELECT site_id, tier, path, derivation, day::TIMESTAMP, arg_max(value, seq)
    FROM series_readings WHERE derivation = 'late' AND rejected GROUP BY ALL
    UNION ALL
    SELECT site_id, tier, path, derivation, day::TIMESTAMP, sum(sign * value)
    FROM series_readings WHERE derivation = 'sum' AND NOT rejected OR derivation = 'balance' AND on_time GROUP BY ALL
    UNION ALL
    SELECT site_id, tier, path, derivation, day::TIMESTAMP, avg(value)
    FROM series_readings WHERE derivation = 'mean' AND NOT rejected GROUP BY ALL
),
writes AS (
    SELECT DISTINCT * REPLACE (timezone('UTC', ts) AS ts, timezone('UTC', written_at) AS written_at) FROM series_points
),
stored_points AS (
    SELECT *, count(*) OVER (PARTITION BY site_id, path, ts) AS writes FROM writes
    QUALIFY row_number() OVER (PARTITION BY site_id, path, ts ORDER BY batch_id DESC, seq DESC) = 1
)
