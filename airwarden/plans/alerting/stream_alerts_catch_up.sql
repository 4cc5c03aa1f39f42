-- Uses: topic_windows, table_rules, routes
WITH queued AS (
    SELECT topic, partition_id, record_offset, ts,
           cume_dist() OVER (PARTITION BY topic, partition_id ORDER BY record_offset) AS turn
    FROM topic_readings
), dealt AS (
    SELECT *, (row_number() OVER (ORDER BY turn, topic, partition_id) - 1)
                  // greatest(100, (count(*) OVER () + 9) // 10) AS batch
    FROM queued
), batches AS (
    SELECT batch,
           max(max(ts))
               OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS known,
           max(max(ts)) OVER () AS newest
    FROM dealt
    GROUP BY batch
), means AS (
    SELECT window_start, avg(temperature) AS t_avg, avg(humidity) AS h_avg
    FROM topic_windows
    JOIN dealt USING (topic, partition_id, record_offset)
    JOIN batches USING (batch)
    WHERE window_start + INTERVAL 70 SECOND <= newest
      AND (known IS NULL OR window_start + INTERVAL 70 SECOND > known)
    GROUP BY window_start
)
SELECT topic, window_start, window_start + INTERVAL 60 SECOND AS window_end, t_avg, h_avg,
       code, message
FROM means
JOIN table_rules ON t_low < t_avg AND t_avg < t_high OR h_low < h_avg AND h_avg < h_high
JOIN routes USING (code)
