SELECT *, date_trunc('hour', ts_date) AS hour_start
FROM nearest_centres
WHERE cluster_no IS NOT NULL
