WITH placed AS (
    SELECT ts_date, ts_date::DATE AS frame_date, hour(ts_date)::INT AS hour FROM usable_points
),
frames AS (
    SELECT frame_date, unnest((SELECT list(DISTINCT hour) FROM placed)) AS hour
    FROM (SELECT DISTINCT frame_date FROM placed)
)
SELECT
    frame_date, hour,
    strftime(frame_date, '%m-%d-%y') AS day,
    (row_number() OVER (ORDER BY frame_date, hour))::INT AS frame_no,
    count(ts_date) AS points,
    least(count(ts_date), 7)::INT AS k
FROM frames
LEFT JOIN placed USING (frame_date, hour)
GROUP BY frame_date, hour
