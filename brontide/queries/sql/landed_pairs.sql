SELECT ts_date AS timestamp, x.value AS lon, y.value AS lat
FROM landed_series x
JOIN landed_series y USING (ts_date)
WHERE x.measure = 'lon' AND y.measure = 'lat'
