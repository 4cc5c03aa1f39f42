-- Uses: topic_windows
WITH batches AS (
    SELECT date_trunc('hour', appended_at) AS batch,
           max(max(ts))
               OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS known,
           max(max(ts)) OVER () AS newest
    FROM topic_readings
    GROUP BY batch
)
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end,
       count(*) AS n_readings, avg(temperature) AS t_avg, avg(humidity) AS h_avg
FROM topic_windows JOIN batches ON batch = date_trunc('hour', appended_at)
WHERE window_start + INTERVAL 70 SECOND <= newest
  AND (known IS NULL OR window_start + INTERVAL 70 SECOND > known)
GROUP BY window_start
