SELECT
    source_file, row_idx, ts_date, f.lon, f.lat,
    first(cluster_no ORDER BY (f.lon - c.lon) ** 2 + (f.lat - c.lat) ** 2, cluster_no) AS cluster_no
FROM granule_flashes f
LEFT JOIN first_centres c ON isfinite(f.lon) AND isfinite(f.lat)
GROUP BY ALL
