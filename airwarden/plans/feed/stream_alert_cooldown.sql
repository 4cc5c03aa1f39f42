-- Uses: topic_alerts
WITH RECURSIVE starts AS (
    SELECT topic, code, window_start,
           row_number() OVER (PARTITION BY topic, code ORDER BY window_start) AS start_no
    FROM topic_alerts
    WHERE window_start IS NOT NULL AND code IS NOT NULL
    GROUP BY topic, code, window_start
), sent AS (
    SELECT *, 0::BIGINT AS n_suppressed FROM starts WHERE start_no = 1
    UNION ALL
    SELECT topic, code, min(starts.window_start), min(starts.start_no),
           min(starts.start_no - sent.start_no - 1)
    FROM sent JOIN starts USING (topic, code)
    WHERE starts.window_start >= sent.window_start + INTERVAL 300 SECOND
    GROUP BY topic, code
)
SELECT topic, code, window_start, n_suppressed FROM sent
