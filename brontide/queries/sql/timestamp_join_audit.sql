WITH pairs AS (
    SELECT
        date_trunc('hour', ts_date) AS hour_start,
        count(*) AS joined,
        count(*) FILTER (x.source_file <> y.source_file OR x.row_idx <> y.row_idx) AS mixed
    FROM lon_series x
    JOIN lat_series y USING (ts_date)
    GROUP BY ALL
),
sides AS (
    SELECT
        date_trunc('hour', ts_date) AS hour_start,
        count(*) FILTER (series = 'lon') AS lon_rows,
        count(*) FILTER (series = 'lat') AS lat_rows,
        count(DISTINCT ts_date) FILTER (series = 'lon') AS lon_times,
        count(DISTINCT ts_date) FILTER (series = 'lat') AS lat_times,
        count(DISTINCT ts_date) AS all_times
    FROM stacked_series
    WHERE series <> 'energy' AND ts_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    hour_start, lon_rows, lat_rows,
    coalesce(joined, 0) AS joined_rows,
    coalesce(mixed, 0) AS mixed_rows,
    lon_times AS clean_rows,
    lon_rows - lon_times AS dropped_rows,
    all_times - lat_times AS lon_only,
    all_times - lon_times AS lat_only
FROM sides
LEFT JOIN pairs USING (hour_start)
