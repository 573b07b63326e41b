WITH days AS (
    SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS day
    FROM backfill_requests
),
hours AS (
    SELECT DISTINCT
        request_id,
        day + to_hours(hour) AS hour_start,
        product_line || strftime(hour_start, '/%Y/%j/%H/') AS prefix
    FROM (SELECT *, unnest(hour_list) AS hour FROM days)
    WHERE hour BETWEEN 0 AND 23
)
SELECT
    request_id, hour_start, prefix,
    count(object_key) AS files,
    coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
FROM hours
LEFT JOIN archive_objects ON starts_with(object_key, prefix) AND ends_with(object_key, '.nc')
GROUP BY ALL
