WITH flashes AS (
    SELECT DISTINCT *, CASE WHEN isfinite(energy) THEN energy * 1e15 END AS fj
    FROM energy_series
    WHERE ts_date IS NOT NULL
)
SELECT
    date_trunc('hour', ts_date) AS hour_start,
    count(*) AS flashes, count(fj) AS with_energy,
    sum(fj) AS total_fj, avg(fj) AS mean_fj, max(fj) AS max_fj
FROM flashes
GROUP BY ALL
