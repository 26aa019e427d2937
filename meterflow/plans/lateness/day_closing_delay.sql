-- A reading closes the day that the clock was in when it arrived, if it lies on a later one.
SELECT site_id, topic, clock::DATE AS day, seq AS closing_seq, received_at AS closed_at,
       (epoch_us(received_at) - epoch_us((clock::DATE + 1)::TIMESTAMP)) / 60e6 AS delay_minutes
FROM classified WHERE classified.day > clock::DATE
