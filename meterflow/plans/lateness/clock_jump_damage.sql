WITH without_jumps AS (
    SELECT site_id, topic, seq,
           max(ts) OVER (PARTITION BY site_id, topic ORDER BY seq) >= day + if(topic = 'water', 4, 1) AS still_rejected
    FROM usable WHERE ts <= received_at + INTERVAL 1 HOUR
), marked AS (
    SELECT *, still_rejected IS NULL AS jump FROM classified LEFT JOIN without_jumps USING (site_id, topic, seq)
)
SELECT site_id, topic, count(*) FILTER (jump) AS jumps, min(seq) FILTER (jump) AS first_jump_seq,
       max(ts) FILTER (jump) AS furthest_ts,
       count(*) FILTER (status = 'rejected' AND NOT still_rejected) AS wrongly_rejected
FROM marked GROUP BY ALL HAVING jumps > 0
