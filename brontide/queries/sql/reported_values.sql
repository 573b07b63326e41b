SELECT series, ts_date, CASE WHEN series = 'energy' THEN value * 1e15 ELSE value END AS value
FROM stacked_series
WHERE isfinite(value)
