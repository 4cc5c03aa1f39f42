-- Uses: closed_means, table_rules, routes
SELECT if(closed_early, 1, 2) AS run_no, topic, window_start, window_end, t_avg, h_avg, code,
       message
FROM closed_means
JOIN table_rules ON t_low < t_avg AND t_avg < t_high OR h_low < h_avg AND h_avg < h_high
JOIN routes USING (code)
