SELECT
    ts_date, p.lon, p.lat, cluster_no,
    sqrt((p.lon - c.lon) ** 2 + (p.lat - c.lat) ** 2) AS distance
FROM clean_points p
LEFT JOIN first_centres c ON isfinite(p.lon) AND isfinite(p.lat)
QUALIFY row_number() OVER (PARTITION BY ts_date ORDER BY distance, cluster_no) = 1
