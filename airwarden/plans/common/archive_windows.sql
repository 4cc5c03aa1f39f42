-- Each timed reading of the archive, once for each of its two windows.
SELECT *, time_bucket(INTERVAL 30 SECOND, ts) - hop * INTERVAL 30 SECOND AS window_start
FROM readings, (VALUES (0), (1)) AS hops(hop)
WHERE ts IS NOT NULL
