WITH hours AS (
    SELECT cluster_no, hour_start, count(*) AS points, avg(lon) AS mean_lon, avg(lat) AS mean_lat
    FROM labelled_points
    GROUP BY ALL
)
SELECT
    h.*,
    p.hour_start AS previous_hour,
    h.points - p.points AS point_change,
    sqrt((h.mean_lon - p.mean_lon) ** 2 + (h.mean_lat - p.mean_lat) ** 2) AS shift_degrees
FROM hours h
ASOF LEFT JOIN hours p ON p.cluster_no = h.cluster_no AND p.hour_start < h.hour_start
