-- Uses: archive_means, table_rules
WITH matches AS (
    SELECT rule_no, id, code, (t_low < t_high OR h_low < h_high) IS TRUE AS can_fire, window_start,
           lag(window_start) OVER (PARTITION BY rule_no ORDER BY window_start) AS previous
    FROM table_rules
    LEFT JOIN archive_means ON t_low < t_avg AND t_avg < t_high OR h_low < h_avg AND h_avg < h_high
)
SELECT id AS rule_id, code, can_fire, count(window_start) AS n_windows,
       count(window_start)
           FILTER (previous IS DISTINCT FROM window_start - INTERVAL 30 SECOND) AS n_episodes,
       min(window_start) AS first_start, max(window_start) AS last_start
FROM matches
GROUP BY rule_no, id, code, can_fire
