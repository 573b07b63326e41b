WITH flashes AS (
    SELECT
        source_file,
        unnest(range(len(offsets))) AS row_idx,
        epoch,
        unnest(offsets) * unit_micros AS shift,
        unnest(flash_lat) AS lat,
        unnest(flash_lon) AS lon,
        unnest(flash_energy) AS energy
    FROM checked_granules
    WHERE verdict = 'ok'
),
timed AS (
    SELECT *, epoch_us(epoch) + try_cast(round_even(shift, 0) AS HUGEINT) AS micros FROM flashes
)
SELECT
    source_file, row_idx,
    CASE WHEN micros BETWEEN epoch_us(TIMESTAMP '0001-01-01')
        AND epoch_us(TIMESTAMP '9999-12-31 23:59:59.999999')
        THEN make_timestamp(micros::BIGINT)
    END AS ts_date,
    lat, lon, energy
FROM timed
