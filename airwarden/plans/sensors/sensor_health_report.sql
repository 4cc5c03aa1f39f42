SELECT sensor_id,
       CASE WHEN count(sensors.sensor_id) = 0 THEN 'unregistered'
            WHEN count(received_at) = 0 THEN 'never_seen' ELSE 'active' END AS status,
       building_id, count(received_at) AS n_readings,
       count(received_at) - count(ts) AS n_untimed,
       count(received_at) FILTER (temperature IS NULL OR humidity IS NULL) AS n_incomplete,
       count(*) FILTER (NOT abs(temperature) < 300 OR humidity NOT BETWEEN 0 AND 100) AS n_invalid,
       count(*) - count(DISTINCT (ts, temperature, humidity)) AS n_repeats,
       max(received_at) AS last_received
FROM readings FULL JOIN sensors USING (sensor_id)
WHERE sensor_id IS NOT NULL
GROUP BY sensor_id, building_id
