WITH complete AS (
    SELECT source_file, row_idx, true AS in_all
    FROM stacked_series
    GROUP BY source_file, row_idx
    HAVING count(DISTINCT series) = 3
)
SELECT
    source_file,
    count(*) FILTER (series = 'lon') AS lon_rows,
    count(*) FILTER (series = 'lat') AS lat_rows,
    count(*) FILTER (series = 'energy') AS energy_rows,
    count(DISTINCT row_idx) AS flashes,
    count(DISTINCT row_idx) FILTER (in_all) AS complete_flashes,
    count(*) - count(DISTINCT (series, row_idx)) AS repeated_rows,
    CASE
        WHEN count(DISTINCT series) < 3 THEN 'missing_series'
        WHEN complete_flashes < flashes THEN 'incomplete'
        WHEN repeated_rows > 0 THEN 'repeated'
        ELSE 'ok'
    END AS status
FROM stacked_series
LEFT JOIN complete USING (source_file, row_idx)
GROUP BY source_file
