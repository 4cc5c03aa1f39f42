-- Uses: topic_alerts
WITH marked AS (
    SELECT *, window_start > lag(window_start) OVER series + INTERVAL 30 SECOND AS after_gap
    FROM topic_alerts
    WHERE window_start IS NOT NULL AND code IS NOT NULL
    WINDOW series AS (PARTITION BY topic, code ORDER BY window_start)
), numbered AS (
    SELECT *,
           count(*) FILTER (after_gap)
               OVER (PARTITION BY topic, code ORDER BY window_start) AS episode
    FROM marked
)
SELECT topic, code, min(window_start) AS episode_start,
       max(window_start) + INTERVAL 60 SECOND AS episode_end,
       count(DISTINCT window_start) AS n_windows, count(*) AS n_records,
       min(t_avg) FILTER (isfinite(t_avg)) AS t_min, max(t_avg) FILTER (isfinite(t_avg)) AS t_max,
       min(h_avg) FILTER (isfinite(h_avg)) AS h_min, max(h_avg) FILTER (isfinite(h_avg)) AS h_max
FROM numbered
GROUP BY topic, code, episode
