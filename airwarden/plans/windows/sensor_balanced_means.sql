-- Uses: archive_windows
WITH weighed AS (
    SELECT window_start, sensor_id,
           CASE WHEN isfinite(temperature) THEN temperature END AS t,
           CASE WHEN isfinite(humidity) THEN humidity END AS h,
           count(t) OVER own AS t_count, count(h) OVER own AS h_count
    FROM archive_windows
    WHERE sensor_id IS NOT NULL
    WINDOW own AS (PARTITION BY window_start, sensor_id)
)
SELECT window_start, count(DISTINCT sensor_id) AS n_sensors,
       avg(t) AS t_avg,
       sum(t / t_count) / count(DISTINCT sensor_id) FILTER (t_count > 0) AS t_balanced,
       avg(h) AS h_avg,
       sum(h / h_count) / count(DISTINCT sensor_id) FILTER (h_count > 0) AS h_balanced
FROM weighed
GROUP BY window_start
