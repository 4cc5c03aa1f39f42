-- Uses: topic_windows, table_rules, routes
WITH means AS (
    SELECT sensor_id, window_start, avg(temperature) AS t_avg, avg(humidity) AS h_avg,
           max(max(ts)) OVER () AS newest
    FROM topic_windows
    WHERE sensor_id IS NOT NULL
    GROUP BY sensor_id, window_start
)
SELECT DISTINCT sensor_id, window_start, code, topic, t_avg, h_avg
FROM means
JOIN table_rules ON t_low < t_avg AND t_avg < t_high OR h_low < h_avg AND h_avg < h_high
JOIN routes USING (code)
WHERE window_start + INTERVAL 70 SECOND <= newest
