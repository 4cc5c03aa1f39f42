-- Uses: closed_means, builtin_rules, routes
SELECT topic, window_start, window_end, t_avg, h_avg, code, message
FROM closed_means
JOIN builtin_rules ON t_low < t_avg AND t_avg < t_high OR h_low < h_avg AND h_avg < h_high
JOIN routes USING (code)
