WITH scaled AS (
    SELECT *, abs(value)::VARCHAR::DECIMAL(38, 23) AS exact,
           replace(exact::VARCHAR, '.', '')::HUGEINT AS digits,
           digits // 10000000000000000000 AS floored, digits % 10000000000000000000 AS rest,
           floored + (rest > 5000000000000000000 OR rest = 5000000000000000000 AND floored % 2 = 1)::INT AS units
    FROM usable
    WHERE topic IN ('electrical', 'hvac', 'motion', 'thermo', 'totalenergy', 'totalwater', 'water')
      AND regexp_full_match(sensor, '[A-Za-z0-9_]+') AND abs(value) < 1e14
)
SELECT site_id, 'sensors.' || topic AS topic, seq,
       '(''' || sensor || ''', ''' || strftime(ts, '%Y-%m-%d %H:%M') || ''', '
           || if(value < 0 AND units > 0, '-', '') || (units // 10000)::VARCHAR
           || CASE WHEN units % 10000 > 0 THEN '.' || rtrim(lpad((units % 10000)::VARCHAR, 4, '0'), '0')
                   WHEN is_meter OR topic = 'motion' THEN '' ELSE '.0' END
           || ')' AS payload
FROM scaled
