-- Uses: topic_readings
SELECT decode(record_key) AS record_key, sensor_id, ts, temperature, humidity
FROM topic_readings AS records
QUALIFY records.record_key IS NULL
    OR row_number() OVER (PARTITION BY records.record_key, payload) = 1
