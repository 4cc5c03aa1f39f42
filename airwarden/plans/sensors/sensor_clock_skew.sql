WITH lags AS (
    SELECT sensor_id, floor((epoch_us(received_at) - epoch_us(ts)) / 1000)::BIGINT AS lag_ms
    FROM readings
    WHERE sensor_id IS NOT NULL AND ts IS NOT NULL
)
SELECT sensor_id, count(*) AS n_readings, min(lag_ms) AS min_lag_ms,
       list_sort(list(lag_ms))[(count(*) + 1) // 2] AS median_lag_ms, max(lag_ms) AS max_lag_ms,
       count(*) FILTER (lag_ms < -10000) AS n_ahead, count(*) FILTER (lag_ms > 10000) AS n_behind,
       CASE WHEN median_lag_ms < -10000 THEN 'ahead'
            WHEN median_lag_ms > 10000 THEN 'behind' ELSE 'ok' END AS verdict
FROM lags
GROUP BY sensor_id
