-- Uses: topic_readings
SELECT sensor_id, max(ts) AS last_seen,
       last(temperature ORDER BY ts, temperature) FILTER (isfinite(temperature)) AS temperature,
       max(ts) FILTER (isfinite(temperature)) AS temperature_at,
       last(humidity ORDER BY ts, humidity) FILTER (isfinite(humidity)) AS humidity,
       max(ts) FILTER (isfinite(humidity)) AS humidity_at
FROM topic_readings
WHERE sensor_id IS NOT NULL AND ts IS NOT NULL
GROUP BY sensor_id
