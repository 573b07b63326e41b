SELECT 'lon' AS series, ts_date, lon AS value, source_file, row_idx FROM lon_series
UNION ALL SELECT 'lat', ts_date, lat, source_file, row_idx FROM lat_series
UNION ALL SELECT 'energy', ts_date, energy, source_file, row_idx FROM energy_series
