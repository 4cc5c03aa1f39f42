SELECT sensor_id, ts, temperature, avg(temperature) OVER history AS baseline,
       count(*) OVER history AS n_history
FROM readings
WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND abs(temperature) < 300
WINDOW history AS (
    PARTITION BY sensor_id ORDER BY epoch_us(ts) RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING
)
QUALIFY n_history >= 3 AND abs(temperature - baseline) > 8
