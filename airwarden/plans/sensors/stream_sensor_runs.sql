-- Uses: topic_readings
WITH marked AS (
    SELECT *, max(ts) OVER () AS newest,
           ts > lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts) + INTERVAL 60 SECOND AS after_gap
    FROM topic_readings
    WHERE sensor_id IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY sensor_id ORDER BY ts) AS run_no
    FROM marked
)
SELECT sensor_id, min(ts) AS run_start, max(ts) AS run_end, count(*) AS n_readings,
       avg(temperature) AS t_avg, avg(humidity) AS h_avg
FROM numbered
GROUP BY sensor_id, run_no, newest
HAVING max(ts) + INTERVAL 70 SECOND <= newest
