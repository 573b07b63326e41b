WITH winners AS (
    SELECT source_file
    FROM checked_granules
    LEFT JOIN standard_names ON file_name = source_file
    WHERE verdict IN ('ok', 'empty')
    QUALIFY file_name IS NULL OR 1 = row_number() OVER (
        PARTITION BY named_product, platform, start_ts ORDER BY created_ts DESC, source_file DESC
    )
)
SELECT * FROM granule_flashes JOIN winners USING (source_file)
