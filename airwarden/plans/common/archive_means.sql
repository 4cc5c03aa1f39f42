-- The archive's window means over all sensors.
-- Uses: archive_windows
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end,
       count(*) AS n_readings, avg(temperature) AS t_avg, avg(humidity) AS h_avg
FROM archive_windows
GROUP BY window_start
