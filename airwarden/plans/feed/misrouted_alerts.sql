-- Uses: topic_alerts, routes
SELECT topic_alerts.topic, code, routes.topic AS expected_topic, count(*) AS n_records,
       min(appended_at) AS first_seen, max(appended_at) AS last_seen
FROM topic_alerts LEFT JOIN routes USING (code)
WHERE code IS NOT NULL AND split_part(topic_alerts.topic, '.', -1) IS DISTINCT FROM routes.topic
GROUP BY ALL
