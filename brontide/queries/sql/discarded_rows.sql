WITH placed AS (
    SELECT
        *,
        first_value(source_file) OVER by_time AS kept_file,
        first_value(row_idx) OVER by_time AS kept_row_idx
    FROM stacked_series
    WHERE ts_date IS NOT NULL
    WINDOW by_time AS (PARTITION BY series, ts_date ORDER BY source_file, row_idx)
    QUALIFY row_number() OVER by_time > 1
)
SELECT
    series, source_file, row_idx, ts_date, count(*) AS discarded, kept_file, kept_row_idx,
    CASE WHEN source_file = kept_file AND row_idx = kept_row_idx
        THEN 'reloaded' ELSE 'shared_time'
    END AS reason
FROM placed
GROUP BY ALL
