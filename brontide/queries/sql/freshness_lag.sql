SELECT
    series,
    coalesce(n.platform, 'unknown') AS platform,
    max(ts_date) FILTER (ts_date <= TIMESTAMP '2025-01-03 00:30:00') AS latest_ts,
    (epoch_us(TIMESTAMP '2025-01-03 00:30:00') - epoch_us(latest_ts)) / 1e6 AS lag_seconds,
    coalesce(lag_seconds > 3600, true) AS is_stale
FROM stacked_series
LEFT JOIN standard_names n ON file_name = source_file
GROUP BY 1, 2
