-- Uses: topic_alerts, routes
SELECT topic_alerts.topic AS source_topic, partition_id, record_offset, routes.topic,
       date_trunc('second', window_start) AS window_start, t_avg, h_avg, code, message,
       date_trunc('millisecond', emitted_at) AS emitted_at
FROM topic_alerts JOIN routes USING (code)
WHERE window_start IS NOT NULL AND window_end IS NOT NULL
