-- The topic's window means over all sensors.
-- Uses: topic_windows
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end,
       count(*) AS n_readings, avg(temperature) AS t_avg, avg(humidity) AS h_avg,
       max(appended_at) AS last_appended_at
FROM topic_windows
GROUP BY window_start
