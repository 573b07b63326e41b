SELECT measure, file_name[:-9] || '.nc' AS source_file, row_idx, ts_date, value
FROM data_lines
WHERE reason IS NULL AND file_name[-8] = '.'
