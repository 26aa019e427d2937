SELECT site_id, topic, seq, payload, timezone('UTC', received_at) AS received_at FROM subscribed
