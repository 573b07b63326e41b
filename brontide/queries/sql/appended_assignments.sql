SELECT lon, lat, cluster_no FROM labelled_points WHERE ts_date < TIMESTAMP '2025-01-01'
UNION ALL
SELECT lon, lat, cluster_no FROM labelled_points
