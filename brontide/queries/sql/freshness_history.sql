WITH checks AS (
    SELECT
        min(last_modified) AS first_arrival,
        unnest(generate_series(
            date_trunc('hour', min(last_modified)), max(last_modified), INTERVAL 1 HOUR
        )) AS check_ts
    FROM flash_product_objects
),
expected AS (
    SELECT
        platform,
        unnest((SELECT list(check_ts) FROM checks WHERE check_ts >= first_arrival)) AS check_ts
    FROM (SELECT DISTINCT platform FROM flash_product_objects)
)
SELECT
    e.platform, check_ts,
    max(end_ts) AS newest_end,
    (epoch_us(check_ts) - epoch_us(newest_end)) / 1e6 AS lag_seconds,
    coalesce(lag_seconds > 3600, true) AS is_stale
FROM expected e
LEFT JOIN flash_product_objects o ON o.platform = e.platform AND last_modified <= check_ts
GROUP BY e.platform, check_ts
