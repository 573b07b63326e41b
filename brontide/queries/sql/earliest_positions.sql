SELECT
    (row_number() OVER (ORDER BY timestamp, lat NULLS LAST, lon NULLS LAST))::INT AS seq,
    timestamp, lat, lon
FROM landed_pairs
QUALIFY seq <= 20
