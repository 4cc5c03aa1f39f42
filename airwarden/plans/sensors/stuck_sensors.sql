WITH points AS (
    SELECT sensor_id, ts, temperature, humidity
    FROM readings
    WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND isfinite(temperature) AND isfinite(humidity)
    QUALIFY row_number()
        OVER (PARTITION BY sensor_id, ts ORDER BY temperature DESC, humidity DESC) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts)
            - row_number()
                OVER (PARTITION BY sensor_id, temperature, humidity ORDER BY ts) AS stretch
    FROM points
)
SELECT sensor_id, min(ts) AS stuck_from, max(ts) AS stuck_until, count(*) AS n_points,
       temperature, humidity
FROM numbered
GROUP BY sensor_id, temperature, humidity, stretch
HAVING count(*) >= 10
