-- Uses: topic_readings
SELECT * FROM (
    SELECT sensor_id, ts, temperature, humidity, received_at, 'archive' AS origin FROM readings
    UNION ALL
    SELECT sensor_id, ts, temperature, humidity, appended_at, 'topic' FROM topic_readings
)
WHERE sensor_id IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sensor_id, ts
    ORDER BY received_at DESC, origin = 'topic' DESC,
             temperature DESC NULLS LAST, humidity DESC NULLS LAST
) = 1
