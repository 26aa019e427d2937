WITH water AS (
    SELECT * FROM classified WHERE topic = 'water'
), publications AS (
    SELECT d.site_id, d.day, min(w.seq) AS trigger_seq, 'closed' AS cause
    FROM (SELECT DISTINCT site_id, day FROM water WHERE status = 'on_time') d
    JOIN water w ON w.site_id = d.site_id AND w.ts >= d.day + 1
    GROUP BY d.site_id, d.day
    UNION ALL
    SELECT site_id, day, seq, 'late' FROM water WHERE status = 'late_accepted'
)
SELECT site_id, day, row_number() OVER (PARTITION BY site_id, day ORDER BY trigger_seq) AS version,
       trigger_seq, cause, sum(value) AS total
FROM publications JOIN water USING (site_id, day)
WHERE status <> 'rejected' AND seq <= trigger_seq
GROUP BY site_id, day, trigger_seq, cause
