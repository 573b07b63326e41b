WITH times AS (
    SELECT DISTINCT
        ts_date,
        unnest(['all', 'day', 'hour']) AS level,
        unnest(['all', strftime(ts_date, '%Y-%m-%d'), strftime(ts_date, '%H')]) AS period
    FROM lon_series
    WHERE ts_date IS NOT NULL
)
SELECT
    level, period,
    (row_number() OVER (PARTITION BY level ORDER BY period))::INT AS seq,
    count(*) AS timestamps, min(ts_date) AS first_ts, max(ts_date) AS last_ts
FROM times
GROUP BY level, period
