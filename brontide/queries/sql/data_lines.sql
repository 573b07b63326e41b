WITH numbered AS (
    SELECT
        file_name, landed_at, measure,
        unnest(range(1, len(lines) + 1)) AS line_no,
        unnest(lines) AS line_text
    FROM headed_files
    WHERE right_header
)
SELECT
    *,
    row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS row_idx,
    string_split(line_text, ',') AS fields,
    try_cast(regexp_extract(
        fields[1], '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?$'
    ) AS TIMESTAMP) AS ts_date,
    try_cast(fields[2] AS DOUBLE) AS value,
    CASE
        WHEN len(fields) <> 2 THEN 'field_count'
        WHEN fields[1] <> '' AND (ts_date IS NULL OR year(ts_date) < 1) THEN 'bad_time'
        WHEN NOT regexp_full_match(fields[2], '([+-]?\d+(\.\d+)?([eE][+-]?\d+)?)?')
            THEN 'bad_number'
    END AS reason
FROM numbered
WHERE line_no > 1 AND line_text <> ''
