WITH halts AS (
    SELECT site_id, topic[9:] AS topic, min(seq) AS stop_seq FROM judged_messages WHERE reason IS NOT NULL GROUP BY ALL
), progress AS (
    SELECT site_id, topic, max(ts) AS reached
    FROM decoded LEFT JOIN halts USING (site_id, topic) WHERE stop_seq IS NULL OR seq < stop_seq GROUP BY ALL
), counted AS (
    -- Clocks and differences look only backwards, so a halt changes none of those ahead of it.
    SELECT * FROM series_readings LEFT JOIN halts USING (site_id, topic) WHERE stop_seq IS NULL OR seq < stop_seq
), daily AS (
    SELECT site_id, path, day::TIMESTAMP AS ts, if(derivation = 'mean', avg(value), sum(sign * value)) AS value
    FROM counted WHERE derivation IN ('sum', 'mean') AND NOT rejected OR derivation = 'balance' AND on_time
    GROUP BY site_id, path, day, derivation
), held_back AS (
    SELECT d.site_id, d.path, d.ts
    FROM daily d JOIN series_inputs i USING (path) LEFT JOIN progress p USING (site_id, topic)
    WHERE p.reached IS NULL OR p.reached < d.ts + INTERVAL 1 DAY
)
SELECT site_id, path, ts, value FROM daily ANTI JOIN held_back USING (site_id, path, ts)
UNION ALL
SELECT site_id, path, ts, arg_max(if(derivation = 'diff', diff, value), seq)
FROM counted WHERE derivation IN ('copy', 'diff') GROUP BY ALL
UNION ALL
SELECT site_id, path, day::TIMESTAMP, arg_max(value, seq)
FROM counted WHERE derivation = 'late' AND rejected GROUP BY ALL
