SELECT source_file, row_idx, x.ts_date AS timestamp, lon, lat
FROM (SELECT DISTINCT * FROM lon_series) x
JOIN (SELECT DISTINCT * FROM lat_series) USING (source_file, row_idx)
