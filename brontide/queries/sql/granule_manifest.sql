SELECT
    object_key, product, hour_start, file_name, size_bytes, last_modified,
    platform, start_ts, end_ts, created_ts,
    file_name[:-4] || '.ene.csv' AS ene_file,
    file_name[:-4] || '.lat.csv' AS lat_file,
    file_name[:-4] || '.lon.csv' AS lon_file
FROM granule_objects
LEFT JOIN standard_names USING (file_name)
