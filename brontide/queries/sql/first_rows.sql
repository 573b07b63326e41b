SELECT *
FROM stacked_series
WHERE ts_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY series, ts_date ORDER BY source_file, row_idx) = 1
