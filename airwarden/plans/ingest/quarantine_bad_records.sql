-- Uses: topic_readings
SELECT topic, partition_id, record_offset,
       CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
            WHEN body IS NULL THEN 'not_json'
            WHEN ts IS NULL THEN 'no_time'
            WHEN temperature IS NULL AND humidity IS NULL THEN 'no_metric'
            WHEN NOT isfinite(temperature)
                OR NOT isfinite(humidity) THEN 'not_finite' END AS reason,
       sensor_id, coalesce(octet_length(payload), 0)::INTEGER AS payload_bytes
FROM topic_readings
WHERE reason IS NOT NULL
