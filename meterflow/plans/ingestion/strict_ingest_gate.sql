SELECT site_id, topic, count(*) AS messages, count(reason) AS bad_messages, stop_seq,
       count(*) FILTER (stop_seq IS NULL OR seq < stop_seq) AS accepted, count(reason) = 0 AS passed
FROM (SELECT *, min(seq) FILTER (reason IS NOT NULL) OVER (PARTITION BY site_id, topic) AS stop_seq
      FROM judged_messages)
GROUP BY ALL
