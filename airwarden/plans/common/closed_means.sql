-- The topic's windows that the watermark closes, and whether it did before the changeover.
-- Uses: topic_means
SELECT *, coalesce(window_end + INTERVAL 10 SECOND <= (
           SELECT max(ts) FROM topic_readings WHERE ts < TIMESTAMP '2025-03-06 04:00:00'
       ), false) AS closed_early
FROM topic_means
WHERE window_end + INTERVAL 10 SECOND <= (SELECT max(ts) FROM topic_readings)
