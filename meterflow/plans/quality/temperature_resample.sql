WITH spans AS (
    SELECT *, lead(ts) OVER thermometer AS next_ts, lead(value) OVER thermometer AS next_value
    FROM temperatures WINDOW thermometer AS (PARTITION BY site_id, sensor ORDER BY ts)
), ticks AS (
    SELECT *, unnest(generate_series(date_trunc('hour', ts), next_ts, INTERVAL 30 MINUTE)) AS tick
    FROM spans WHERE next_ts <= ts + INTERVAL 4 HOUR
)
SELECT site_id, sensor, ts, value, false AS interpolated FROM temperatures WHERE epoch_us(ts) % 1800000000 = 0
UNION ALL
SELECT site_id, sensor, tick,
       value + (next_value - value) * (epoch_us(tick) - epoch_us(ts)) / (epoch_us(next_ts) - epoch_us(ts)), true
FROM ticks WHERE tick > ts AND tick < next_ts
