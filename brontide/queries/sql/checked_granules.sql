WITH delivered AS (
    SELECT
        source_file, time_units, flash_lat, flash_lon, flash_energy,
        flash_time_offset_of_first_event AS offsets,
        count(*) AS deliveries
    FROM granules
    GROUP BY ALL
)
SELECT
    *,
    CASE split_part(time_units, ' ', 1)
        WHEN 'days' THEN 864e8 WHEN 'hours' THEN 36e8 WHEN 'minutes' THEN 6e7
        WHEN 'seconds' THEN 1e6 WHEN 'milliseconds' THEN 1e3 WHEN 'microseconds' THEN 1e0
    END AS unit_micros,
    try_cast(regexp_extract(
        time_units, '^[a-z]+ since (\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)$', 1
    ) AS TIMESTAMP) AS epoch,
    CASE
        WHEN len(offsets) + len(flash_lat) + len(flash_lon) + len(flash_energy) IS NULL
            THEN 'missing_array'
        WHEN len(offsets) <> len(flash_lat) OR len(offsets) <> len(flash_lon)
            OR len(offsets) <> len(flash_energy) THEN 'unequal_lengths'
        WHEN unit_micros IS NULL OR epoch IS NULL OR year(epoch) < 1 THEN 'bad_units'
        WHEN len(offsets) = 0 THEN 'empty'
        ELSE 'ok'
    END AS verdict
FROM delivered
