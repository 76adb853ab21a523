-- Every readable date text of the second venue, with its instant.
WITH texts AS (
    SELECT DISTINCT unnest([start_date, end_date]) AS written FROM alt_markets
),
parts AS (
    SELECT
        written,
        try_strptime(written[:19], '%Y-%m-%dT%H:%M:%S') AS wall_clock,
        if(written[20] = '-', -1, 1) AS direction,
        coalesce(try_cast(written[21:22] AS BIGINT), 0) AS zone_hours,
        coalesce(try_cast(written[24:25] AS BIGINT), 0) AS zone_minutes
    FROM texts
    WHERE regexp_full_match(written, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)?')
)
SELECT
    written,
    make_timestamptz(epoch_us(wall_clock) - direction * (60 * zone_hours + zone_minutes) * 60000000)
        AS instant
FROM parts
WHERE year(wall_clock) > 0 AND zone_minutes < 60 AND 60 * zone_hours + zone_minutes <= 18 * 60
