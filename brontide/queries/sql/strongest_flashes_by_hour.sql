SELECT
    date_trunc('hour', e.ts_date) AS hour_start,
    (row_number() OVER (
        PARTITION BY hour_start ORDER BY energy DESC, source_file, row_idx
    ))::INT AS seq,
    source_file, row_idx, e.ts_date, energy * 1e15 AS energy_fj, lon, lat
FROM (SELECT DISTINCT * FROM energy_series) e
LEFT JOIN (SELECT DISTINCT * FROM lon_series) USING (source_file, row_idx)
LEFT JOIN (SELECT DISTINCT * FROM lat_series) USING (source_file, row_idx)
WHERE e.ts_date IS NOT NULL AND isfinite(energy)
QUALIFY seq <= 10
