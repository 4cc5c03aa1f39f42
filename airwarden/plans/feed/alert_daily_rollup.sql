-- Uses: topic_alerts
WITH per_topic AS (
    SELECT grain, topic,
           CASE WHEN grain IN ('day_code', 'day') THEN window_start::DATE END AS window_day,
           CASE WHEN grain IN ('day_code', 'code') THEN code END AS shown_code,
           count(*) AS records, count(DISTINCT (window_start, code)) AS alerts
    FROM topic_alerts, (VALUES ('day_code'), ('day'), ('code'), ('all')) AS grains(grain)
    WHERE window_start IS NOT NULL AND code IS NOT NULL
    GROUP BY ALL
)
SELECT grain, window_day, shown_code AS code, sum(records)::BIGINT AS n_records,
       sum(alerts)::BIGINT AS n_alerts, count(*) AS n_topics,
       first(topic ORDER BY alerts DESC, topic) AS top_topic
FROM per_topic
GROUP BY ALL
