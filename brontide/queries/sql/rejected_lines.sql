SELECT file_name, line_no, reason, line_text FROM data_lines WHERE reason IS NOT NULL
UNION ALL
SELECT file_name, 1, 'bad_header', lines[1] FROM headed_files WHERE NOT right_header
