SELECT *, hour(ts_date)::INT AS hour, strftime(ts_date, '%m-%d-%y') AS day
FROM clean_points
WHERE hour(ts_date) = 0
