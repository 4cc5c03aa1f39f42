-- Uses: topic_alerts
SELECT * EXCLUDE (appended_at) FROM topic_alerts
