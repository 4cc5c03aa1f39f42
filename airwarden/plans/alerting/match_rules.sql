-- Uses: archive_means, table_rules, routes
SELECT window_start, t_avg, h_avg, id AS rule_id, code,
       (t_low < t_avg AND t_avg < t_high) IS TRUE AS temperature_hit,
       (h_low < h_avg AND h_avg < h_high) IS TRUE AS humidity_hit, topic
FROM archive_means
JOIN table_rules ON t_low < t_avg AND t_avg < t_high OR h_low < h_avg AND h_avg < h_high
LEFT JOIN routes USING (code)
