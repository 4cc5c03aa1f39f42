-- Uses: closed_means, table_rules
WITH fired AS (
    SELECT DISTINCT code, window_start, t_avg, h_avg
    FROM closed_means
    JOIN table_rules ON t_low < t_avg AND t_avg < t_high OR h_low < h_avg AND h_avg < h_high
    WHERE code IS NOT NULL
), streaks AS (
    SELECT *,
           epoch(window_start) - 30 * row_number()
               OVER (PARTITION BY code ORDER BY window_start) AS streak
    FROM fired
)
SELECT code, window_start, t_avg, h_avg
FROM streaks
QUALIFY row_number() OVER (PARTITION BY code, streak ORDER BY window_start) = 4
