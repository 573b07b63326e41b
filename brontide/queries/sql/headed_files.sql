SELECT
    file_name, landed_at,
    CASE right(file_name, 7)
        WHEN 'lat.csv' THEN 'lat' WHEN 'lon.csv' THEN 'lon' WHEN 'ene.csv' THEN 'energy'
    END AS measure,
    string_split(replace(csv_text, chr(13) || chr(10), chr(10)), chr(10)) AS lines,
    lines[1] = 'ts_date,' || measure AS right_header
FROM landing_files
