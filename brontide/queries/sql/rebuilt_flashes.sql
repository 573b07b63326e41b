SELECT
    source_file, row_idx,
    coalesce(x.ts_date, y.ts_date, e.ts_date) AS ts_date,
    lon, lat, energy,
    coalesce(x.found, 0) + coalesce(y.found, 0) + coalesce(e.found, 0) AS series_found
FROM (SELECT DISTINCT *, 1 AS found FROM lon_series) x
FULL JOIN (SELECT DISTINCT *, 1 AS found FROM lat_series) y USING (source_file, row_idx)
FULL JOIN (SELECT DISTINCT *, 1 AS found FROM energy_series) e USING (source_file, row_idx)
