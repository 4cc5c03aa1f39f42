-- Uses: topic_readings
SELECT sensor_id, ts AS last_seen, lead(ts) OVER (PARTITION BY sensor_id ORDER BY ts) AS resumed_at
FROM topic_readings
WHERE sensor_id IS NOT NULL AND ts IS NOT NULL
QUALIFY coalesce(resumed_at, max(ts) OVER ()) > ts + INTERVAL 1800 SECOND
