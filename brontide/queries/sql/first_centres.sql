SELECT cluster_no, lon, lat
FROM start_centres
WHERE restart_no = (SELECT min(restart_no) FROM start_centres) AND isfinite(lon) AND isfinite(lat)
