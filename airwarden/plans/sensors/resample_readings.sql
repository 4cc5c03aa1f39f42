-- Uses: valid_readings
WITH points AS (
    SELECT sensor_id, metric, epoch_us(ts) AS micros, avg(value) AS mean,
           lead(micros) OVER series AS next_micros, lead(mean) OVER series AS next_mean
    FROM (UNPIVOT valid_readings ON temperature, humidity INTO NAME metric VALUE value)
    WHERE sensor_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY sensor_id, metric, micros
    WINDOW series AS (PARTITION BY sensor_id, metric ORDER BY micros)
), ticks AS (
    SELECT *, unnest(range(
        ceil(micros / 300000000)::BIGINT * 300000000 - 300000000,
        if(next_micros - micros <= 1800000000, next_micros, micros + 1), 300000000
    )) AS tick
    FROM points
), grid AS (
    SELECT sensor_id, metric, make_timestamp(tick) AS grid_time, if(
        tick = micros, mean, mean + (next_mean - mean) * (tick - micros) / (next_micros - micros)
    ) AS value
    FROM ticks
    WHERE tick >= micros
)
SELECT sensor_id, grid_time, max(value) FILTER (metric = 'temperature') AS temperature,
       max(value) FILTER (metric = 'humidity') AS humidity
FROM grid
GROUP BY ALL
