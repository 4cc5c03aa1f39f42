-- Uses: archive_windows, table_rules, routes
WITH means AS (
    SELECT building_id, window_start, count(*) AS n_readings,
           avg(temperature) AS t_avg, avg(humidity) AS h_avg, max(max(ts)) OVER () AS newest
    FROM archive_windows JOIN sensors USING (sensor_id)
    WHERE building_id IS NOT NULL
    GROUP BY building_id, window_start
)
SELECT DISTINCT building_id, window_start, code, n_readings, t_avg, h_avg
FROM means
JOIN table_rules ON t_low < t_avg AND t_avg < t_high OR h_low < h_avg AND h_avg < h_high
JOIN routes USING (code)
WHERE window_start + INTERVAL 70 SECOND <= newest
