-- Uses: archive_means, table_rules, routes
SELECT topic, code, window_start::DATE AS window_day, count(*) AS n_alerts,
       min(window_start) AS first_start, max(window_start) AS last_start
FROM archive_means
JOIN table_rules ON t_low < t_avg AND t_avg < t_high OR h_low < h_avg AND h_avg < h_high
JOIN routes USING (code)
WHERE window_end + INTERVAL 10 SECOND <= (SELECT max(ts) FROM readings)
GROUP BY ALL
