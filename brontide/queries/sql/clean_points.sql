SELECT x.ts_date, x.value AS lon, y.value AS lat
FROM first_rows x
LEFT JOIN first_rows y ON y.ts_date = x.ts_date AND y.series = 'lat'
WHERE x.series = 'lon'
