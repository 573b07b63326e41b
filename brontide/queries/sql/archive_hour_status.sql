WITH arrivals AS (
    SELECT product, platform, hour_start, start_ts, min(last_modified) AS arrival
    FROM granule_objects
    JOIN standard_names USING (file_name)
    WHERE date_trunc('hour', start_ts) = hour_start
    GROUP BY ALL
)
SELECT
    product, platform, hour_start,
    count(*) AS granules,
    max(arrival) AS last_arrival,
    list(arrival ORDER BY arrival)[180] AS complete_at,
    count(*) FILTER (arrival > start_ts + INTERVAL 60 MINUTES) AS late_granules
FROM arrivals
GROUP BY ALL
