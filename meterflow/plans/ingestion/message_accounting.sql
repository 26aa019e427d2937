WITH fates AS (
    SELECT site_id, topic[9:] AS topic, 'repeat' AS fate FROM subscribed
    QUALIFY row_number() OVER (PARTITION BY site_id, subscribed.topic, seq) > 1
    UNION ALL
    SELECT site_id, topic[9:], 'undecodable' FROM judged_messages WHERE reason IS NOT NULL
    UNION ALL
    SELECT site_id, topic,
           CASE WHEN clock < day + 1 THEN 'on_time'
                WHEN topic = 'water' AND clock < day + 4 THEN 'late_accepted'
                ELSE 'rejected' END
    FROM decoded_in_order
)
SELECT site_id, topic, count(*) AS deliveries, count(*) FILTER (fate = 'repeat') AS repeats,
       count(*) FILTER (fate = 'undecodable') AS undecodable, count(*) FILTER (fate = 'on_time') AS on_time,
       count(*) FILTER (fate = 'late_accepted') AS late_accepted, count(*) FILTER (fate = 'rejected') AS rejected
FROM fates GROUP BY ALL
