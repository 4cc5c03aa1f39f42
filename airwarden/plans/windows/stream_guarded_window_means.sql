-- Uses: archive_windows
WITH arrivals AS (
    SELECT time_bucket(INTERVAL 6 HOUR, received_at) AS batch,
           max(ts) FILTER (ts <= received_at + INTERVAL 10 SECOND) AS accepted
    FROM readings
    GROUP BY batch
), batches AS (
    SELECT batch, max(accepted) OVER () AS newest,
           max(accepted)
               OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS known
    FROM arrivals
)
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end,
       count(*) AS n_readings, avg(temperature) AS t_avg, avg(humidity) AS h_avg
FROM archive_windows JOIN batches ON batch = time_bucket(INTERVAL 6 HOUR, received_at)
WHERE ts <= received_at + INTERVAL 10 SECOND
  AND window_start + INTERVAL 70 SECOND <= newest
  AND (known IS NULL OR window_start + INTERVAL 70 SECOND > known)
GROUP BY window_start
