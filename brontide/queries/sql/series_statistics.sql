WITH entries AS (
    SELECT series, 'value' AS column_name, value AS entry FROM reported_values
    UNION ALL SELECT series, 'ts_date', epoch_us(ts_date) / 1e6 FROM stacked_series
    UNION ALL SELECT series, unnest(['value', 'ts_date']), NULL
    FROM (SELECT unnest(['lon', 'lat', 'energy']) AS series)
)
SELECT
    series, column_name,
    count(entry) AS n,
    avg(entry) AS mean,
    stddev_samp(entry) AS stddev,
    min(entry) AS minimum,
    quantile_cont(entry, 0.25) AS q25,
    quantile_cont(entry, 0.5) AS q50,
    quantile_cont(entry, 0.75) AS q75,
    max(entry) AS maximum
FROM entries
GROUP BY ALL
