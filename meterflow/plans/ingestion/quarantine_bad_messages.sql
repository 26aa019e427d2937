SELECT site_id, topic, seq, payload, reason FROM judged_messages WHERE reason IS NOT NULL
