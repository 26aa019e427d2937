WITH parts AS (
    SELECT site_id, topic[9:] AS topic, seq, received_at,
           regexp_extract(
               payload,
               '\( *''(\w+)'' *, *'' *(\d{4})-(\d\d?)-(\d\d?)[ T]+(\d\d?):(\d\d?)(?::\d\d?)? *'' *, *'
                   || '(?:np\.[a-z0-9]+\()?([0-9.eE+-]+) *\)',
               ['name', 'year', 'month', 'day', 'hour', 'minute', 'number']
           ) AS part
    FROM judged_messages WHERE reason IS NOT NULL
), readable AS MATERIALIZED (
    SELECT * FROM parts WHERE isfinite(try_cast(part.number AS DOUBLE))
)
SELECT site_id, topic, seq, part.name AS sensor,
       try(make_date(part.year::INT, 1, 1) + to_months(part.month::INT - 1) + to_days(part.day::INT - 1)
           + to_hours(part.hour::INT) + to_minutes(part.minute::INT)) AS ts,
       part.number::DOUBLE AS value
FROM readable WHERE ts <= received_at
