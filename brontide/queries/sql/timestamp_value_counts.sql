SELECT
    series, ts_date, count(*) AS n,
    row_number() OVER (PARTITION BY series ORDER BY count(*) DESC, ts_date) AS seq
FROM stacked_series
WHERE series <> 'energy' AND ts_date IS NOT NULL
GROUP BY series, ts_date
