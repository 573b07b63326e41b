SELECT
    object_key,
    string_split(object_key, '/')[-1] AS file_name,
    CASE WHEN payload IS NULL THEN 'gone' ELSE 'fetched' END AS status,
    octet_length(payload) AS stored_bytes,
    sha256(payload) AS sha256,
    payload IS NOT NULL AND ends_with(object_key, '.nc') AS to_decode
FROM archive_objects
