-- Uses: table_rules
WITH points AS (
    SELECT sensor_id, ts, avg(temperature) AS t_avg, avg(humidity) AS h_avg,
           least(epoch_us(lead(ts, 1, ts) OVER series) - epoch_us(ts), 900000000) / 1e6 AS held
    FROM readings
    WHERE sensor_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY sensor_id, ts
    WINDOW series AS (PARTITION BY sensor_id ORDER BY ts)
), fired AS (
    SELECT DISTINCT sensor_id, ts, held, code
    FROM points JOIN table_rules
        ON t_low < t_avg AND t_avg < t_high OR h_low < h_avg AND h_avg < h_high
    WHERE code IS NOT NULL
)
SELECT sensor_id, code, count(*) AS n_points, sum(held) AS seconds_in_range, seconds_observed
FROM fired
JOIN (SELECT sensor_id, sum(held) AS seconds_observed FROM points GROUP BY ALL) USING (sensor_id)
GROUP BY ALL
