SELECT
    platform,
    start_ts + INTERVAL 20 SECONDS AS gap_start,
    lead(start_ts) OVER (PARTITION BY platform ORDER BY start_ts) AS gap_end,
    ceil((epoch_us(gap_end) - epoch_us(gap_start)) / 20e6)::BIGINT AS missing_granules
FROM (SELECT DISTINCT platform, start_ts FROM flash_product_objects WHERE payload IS NOT NULL)
QUALIFY gap_end > gap_start
