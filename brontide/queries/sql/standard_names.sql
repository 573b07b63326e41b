WITH names AS (
    SELECT string_split(object_key, '/')[-1] AS file_name FROM archive_objects
    UNION SELECT source_file FROM granules
    UNION SELECT source_file FROM stacked_series
),
stamps AS (
    SELECT file_name, unnest(string_split(file_name, '_')[4:6]) AS stamp
    FROM names
    WHERE regexp_full_match(file_name, 'XR_[^_]+_[^_]+_s[0-9]{14}_e[0-9]{14}_c[0-9]{14}\.nc')
),
times AS (
    SELECT
        file_name,
        stamp[1] AS kind,
        make_timestamp(try_cast(stamp[2:5] AS INT), 1, 1, 0, 0, 0)
            + to_days(try_cast(stamp[6:8] AS INT) - 1)
            + to_hours(try_cast(stamp[9:10] AS INT))
            + to_minutes(try_cast(stamp[11:12] AS INT))
            + to_milliseconds(try_cast(stamp[13:15] AS INT) * 100) AS moment
    FROM stamps
    WHERE strftime(moment, '%Y%j%H%M%S') = stamp[2:14] AND year(moment) > 0
)
SELECT
    file_name,
    string_split(file_name, '_')[2] AS named_product,
    string_split(file_name, '_')[3] AS platform,
    max(moment) FILTER (kind = 's') AS start_ts,
    max(moment) FILTER (kind = 'e') AS end_ts,
    max(moment) FILTER (kind = 'c') AS created_ts
FROM times
GROUP BY file_name
HAVING count(*) = 3
