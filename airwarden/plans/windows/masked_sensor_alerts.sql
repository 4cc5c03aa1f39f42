-- Uses: archive_firings
WITH means AS (
    SELECT sensor_id, window_start, avg(temperature) AS t_avg, avg(humidity) AS h_avg
    FROM archive_windows
    WHERE sensor_id IS NOT NULL
    GROUP BY ALL
), own AS (
    SELECT DISTINCT sensor_id, window_start, code
    FROM means JOIN table_rules
        ON t_low < t_avg AND t_avg < t_high OR h_low < h_avg AND h_avg < h_high
    WHERE code IS NOT NULL
)
SELECT sensor_id, code, count(*) AS n_windows, count(*) - count(shared.code) AS n_masked,
       max(window_start) FILTER (shared.code IS NULL) AS last_masked
FROM own LEFT JOIN archive_firings AS shared USING (window_start, code)
GROUP BY sensor_id, code
