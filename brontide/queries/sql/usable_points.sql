SELECT * FROM clean_points WHERE isfinite(lon) AND isfinite(lat)
