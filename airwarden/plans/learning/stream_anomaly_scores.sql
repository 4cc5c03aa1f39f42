-- Uses: topic_readings, valid_readings
WITH profiles AS (
    SELECT sensor_id AS profiled, avg(temperature) AS t_mean, avg(humidity) AS h_mean,
           stddev_pop(temperature) AS t_spread, stddev_pop(humidity) AS h_spread,
           corr(temperature, humidity) AS rho
    FROM valid_readings
    WHERE temperature IS NOT NULL AND humidity IS NOT NULL
    GROUP BY sensor_id
    HAVING count(*) >= 30 AND t_spread > 0 AND h_spread > 0 AND rho * rho < 0.999
), scored AS (
    SELECT *, (temperature - t_mean) / t_spread AS x, (humidity - h_mean) / h_spread AS y,
           (x * x - 2 * rho * x * y + y * y) / (1 - rho * rho) AS score
    FROM topic_readings JOIN profiles ON profiled = sensor_id
    WHERE abs(temperature) < 300 AND humidity BETWEEN 0 AND 100
)
SELECT topic, partition_id, record_offset, sensor_id, temperature, humidity, score
FROM scored
WHERE score > 13.8
