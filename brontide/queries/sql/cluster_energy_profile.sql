SELECT
    cluster_no,
    count(*) AS points,
    min(p.ts_date) AS first_ts,
    max(p.ts_date) AS last_ts,
    count(value) AS with_energy,
    sum(value * 1e15) AS total_fj,
    median(value * 1e15) AS median_fj,
    max(value * 1e15) AS max_fj
FROM labelled_points p
LEFT JOIN first_rows e ON e.ts_date = p.ts_date AND series = 'energy' AND isfinite(value)
GROUP BY cluster_no
