-- Uses: archive_means, builtin_rules
WITH own AS (
    SELECT sensor_id, window_start, avg(temperature) AS own_t, avg(humidity) AS own_h
    FROM archive_windows
    WHERE sensor_id IS NOT NULL
    GROUP BY ALL
), candidates AS (
    SELECT window_start, code, sensor_id,
           if(code IN ('101', '102'), own_h, own_t) AS sensor_mean,
           if(code IN ('101', '102'), h_avg, t_avg) AS overall_mean
    FROM archive_means
    JOIN builtin_rules ON t_low < t_avg AND t_avg < t_high OR h_low < h_avg AND h_avg < h_high
    JOIN own USING (window_start)
)
SELECT window_start, code, row_number() OVER (
           PARTITION BY window_start, code
           ORDER BY if(code IN ('101', '103'), sensor_mean, -sensor_mean), sensor_id
       )::INTEGER AS rank_no,
       sensor_id, sensor_mean, overall_mean
FROM candidates
WHERE sensor_mean IS NOT NULL
QUALIFY rank_no <= 3
