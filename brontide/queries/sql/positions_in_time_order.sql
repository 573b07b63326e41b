SELECT
    row_number() OVER (ORDER BY ts_date, lat NULLS LAST, lon NULLS LAST) AS seq,
    ts_date AS timestamp, lat, lon
FROM lat_series
JOIN lon_series USING (ts_date)
