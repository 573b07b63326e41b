SELECT
    *,
    coalesce((lon - avg(lon) OVER ()) / nullif(stddev_pop(lon) OVER (), 0), 0) AS lon_z,
    coalesce((lat - avg(lat) OVER ()) / nullif(stddev_pop(lat) OVER (), 0), 0) AS lat_z
FROM usable_points
