-- Uses: topic_means, table_rules, routes
SELECT topic, window_start, window_end, t_avg, h_avg, code, message
FROM topic_means
LEFT JOIN (table_rules JOIN routes USING (code))
       ON t_low < t_avg AND t_avg < t_high OR h_low < h_avg AND h_avg < h_high
WHERE window_end + INTERVAL 10 SECOND > (SELECT max(ts) FROM topic_readings)
