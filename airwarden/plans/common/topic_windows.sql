-- Each timed reading of the topic, once for each of its two windows.
-- Uses: topic_readings
SELECT *, time_bucket(INTERVAL 30 SECOND, ts) - hop * INTERVAL 30 SECOND AS window_start
FROM topic_readings, (VALUES (0), (1)) AS hops(hop)
WHERE ts IS NOT NULL
