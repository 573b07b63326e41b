SELECT
    ts_date::DATE AS flash_date,
    floor(lon)::INT AS cell_lon,
    floor(lat)::INT AS cell_lat,
    count(*) AS points,
    count(DISTINCT hour(ts_date))::INT AS active_hours,
    count(*) / sum(count(*)) OVER (PARTITION BY flash_date) AS day_share
FROM usable_points
WHERE abs(lon) <= 180 AND abs(lat) <= 90
GROUP BY flash_date, cell_lon, cell_lat
