WITH means AS (
    SELECT
        p.ts_date,
        q.cluster_no = p.cluster_no AS is_own,
        avg(sqrt((p.lon - q.lon) * (p.lon - q.lon) + (p.lat - q.lat) * (p.lat - q.lat))) AS mean
    FROM labelled_points p
    JOIN labelled_points q ON q.hour_start = p.hour_start AND q.ts_date <> p.ts_date
    GROUP BY p.ts_date, p.cluster_no, q.cluster_no
),
sides AS (
    SELECT ts_date, min(mean) FILTER (is_own) AS a, min(mean) FILTER (NOT is_own) AS b
    FROM means
    GROUP BY ts_date
)
SELECT
    ts_date, hour_start, cluster_no,
    CASE
        WHEN b IS NULL THEN NULL
        WHEN a IS NULL OR greatest(a, b) = 0 THEN 0
        ELSE (b - a) / greatest(a, b)
    END AS silhouette
FROM labelled_points
LEFT JOIN sides USING (ts_date)
