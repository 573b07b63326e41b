SELECT
    date_trunc('hour', start_ts) AS file_hour,
    date_trunc('hour', ts_date) AS event_hour,
    count(*) AS flashes,
    count(DISTINCT source_file) AS files,
    count(*) FILTER (ts_date < start_ts) AS early_flashes,
    max(greatest(epoch_us(start_ts) - epoch_us(ts_date), 0)) AS max_lead_micros
FROM (SELECT DISTINCT * FROM energy_series)
JOIN standard_names ON file_name = source_file
WHERE ts_date IS NOT NULL
GROUP BY ALL
