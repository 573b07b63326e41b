WITH split AS (
    SELECT *, string_split(object_key, '/') AS step
    FROM archive_objects
    WHERE regexp_full_match(object_key, '[^/]+/[0-9]{4}/[0-9]{3}/([01][0-9]|2[0-3])/[^/]*\.nc')
)
SELECT
    object_key, size_bytes, last_modified, payload,
    step[1] AS product,
    step[5] AS file_name,
    make_timestamp(try_cast(step[2] AS INT), 1, 1, 0, 0, 0)
        + to_days(try_cast(step[3] AS INT) - 1)
        + to_hours(try_cast(step[4] AS INT)) AS hour_start
FROM split
WHERE year(hour_start) = try_cast(step[2] AS INT) AND step[2] <> '0000'
