SELECT
    source_file, deliveries, verdict,
    CASE WHEN verdict IN ('ok', 'empty') THEN len(offsets) END AS flashes,
    flashes - len(list_filter(
        range(1, len(offsets) + 1),
        lambda i: isfinite(offsets[i]) AND isfinite(flash_lat[i])
            AND isfinite(flash_lon[i]) AND isfinite(flash_energy[i])
    )) AS incomplete_flashes
FROM checked_granules
