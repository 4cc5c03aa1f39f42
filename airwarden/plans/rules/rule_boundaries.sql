-- Uses: archive_means, table_rules
WITH silent AS (
    SELECT * FROM archive_means JOIN table_rules
        ON (t_low < t_avg AND t_avg < t_high OR h_low < h_avg AND h_avg < h_high) IS NOT TRUE
)
SELECT window_start, id AS rule_id, code, 'temperature' AS metric, t_avg AS bound
FROM silent WHERE t_low < t_high AND t_avg IN (t_low, t_high)
UNION ALL
SELECT window_start, id, code, 'humidity', h_avg
FROM silent WHERE h_low < h_high AND h_avg IN (h_low, h_high)
