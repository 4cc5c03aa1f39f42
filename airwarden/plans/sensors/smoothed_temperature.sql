WITH RECURSIVE points AS (
    SELECT sensor_id, ts, avg(temperature) AS temperature,
           row_number() OVER (PARTITION BY sensor_id ORDER BY ts) AS step
    FROM readings
    WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND abs(temperature) < 300
    GROUP BY sensor_id, ts
), walk AS (
    SELECT *, temperature AS smoothed FROM points WHERE step = 1
    UNION ALL
    SELECT points.*, 0.2 * points.temperature + 0.8 * walk.smoothed
    FROM walk JOIN points ON points.sensor_id = walk.sensor_id AND points.step = walk.step + 1
)
SELECT sensor_id, ts, temperature, smoothed FROM walk
