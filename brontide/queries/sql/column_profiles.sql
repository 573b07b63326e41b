WITH declared AS (
    SELECT
        series,
        unnest(['ts_date', series, 'source_file', 'row_idx']) AS column_name,
        unnest(['timestamp', 'double', 'string', 'bigint']) AS data_type
    FROM (SELECT unnest(['lon', 'lat', 'energy']) AS series)
)
SELECT
    d.series || '_series' AS table_name, column_name, data_type,
    count(s.series) AS row_count,
    row_count * 4 AS cell_count,
    row_count - CASE data_type
        WHEN 'timestamp' THEN count(ts_date) WHEN 'double' THEN count(value)
        WHEN 'string' THEN count(source_file) ELSE count(row_idx)
    END AS null_count,
    count(*) FILTER (data_type = 'double' AND isnan(value)) AS nan_count,
    row_count - null_count - nan_count AS present_count
FROM declared d
LEFT JOIN stacked_series s ON s.series = d.series
GROUP BY d.series, column_name, data_type
