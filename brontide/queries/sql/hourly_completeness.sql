WITH expected AS (
    SELECT platform, unnest((
        SELECT generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)
        FROM flash_product_objects
    )) AS hour_start
    FROM (SELECT DISTINCT platform FROM flash_product_objects)
),
counted AS (
    SELECT
        platform, hour_start,
        count(object_key) AS files,
        count(DISTINCT start_ts) FILTER (date_trunc('hour', start_ts) = hour_start) AS granules
    FROM expected
    LEFT JOIN flash_product_objects USING (platform, hour_start)
    GROUP BY ALL
)
SELECT *, greatest(180 - granules, 0) AS missing, granules >= 180 AS is_complete
FROM counted
