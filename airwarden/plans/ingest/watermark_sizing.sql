-- Uses: topic_windows
WITH delays(delay_s) AS (VALUES (0), (10), (30), (60), (300), (3600)),
fronted AS (
    SELECT *, max(ts) OVER (
        ORDER BY appended_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
    ) AS front
    FROM topic_windows
), misses AS (
    SELECT delay_s, window_start,
           count(*) OVER (PARTITION BY delay_s, topic, partition_id, record_offset) AS n_missed
    FROM fronted JOIN delays ON window_start + (60 + delay_s) * INTERVAL 1 SECOND <= front
)
SELECT delay_s, (SELECT count(ts) FROM topic_readings) AS n_readings,
       count(*) FILTER (n_missed = 1) AS n_missing_one,
       count(*) FILTER (n_missed = 2) // 2 AS n_missing_both,
       count(DISTINCT window_start) AS n_windows_hit
FROM delays LEFT JOIN misses USING (delay_s)
GROUP BY delay_s
