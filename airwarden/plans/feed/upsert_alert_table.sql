-- Uses: topic_alerts
SELECT topic, window_start, code, t_avg, h_avg, message, emitted_at,
       count(*) OVER alert AS n_deliveries, min(appended_at) OVER alert AS first_appended_at
FROM topic_alerts
WHERE window_start IS NOT NULL AND code IS NOT NULL
WINDOW alert AS (PARTITION BY topic, window_start, code)
QUALIFY row_number() OVER (
    alert ORDER BY emitted_at DESC NULLS LAST, appended_at DESC, partition_id DESC,
        record_offset DESC
) = 1
