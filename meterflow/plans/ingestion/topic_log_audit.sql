SELECT topic, timezone('UTC', received_at)::DATE AS day, topic IN (SELECT topic FROM subscribed) AS subscribed,
       sum(copies)::BIGINT AS deliveries, count(*) AS messages, count(DISTINCT site_id) AS sites,
       count(*) FILTER (coalesce(payload, '') = '') AS empty_messages,
       sum(coalesce(strlen(payload), 0))::BIGINT AS payload_bytes
FROM (SELECT *, count(*) AS copies FROM sensor_messages GROUP BY ALL)
GROUP BY topic, day
