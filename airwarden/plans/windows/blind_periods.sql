-- Uses: archive_means
WITH numbered AS (
    SELECT metric, window_start, isfinite(if(metric = 'humidity', h_avg, t_avg)) AS usable,
           row_number() OVER (PARTITION BY metric ORDER BY window_start) AS window_no
    FROM archive_means, (VALUES ('temperature'), ('humidity')) AS metrics(metric)
), neighbours AS (
    SELECT metric, window_start, lead(window_start) OVER later AS next_start,
           lead(window_no) OVER later - window_no - 1 AS n_spoiled
    FROM numbered
    WHERE usable
    WINDOW later AS (PARTITION BY metric ORDER BY window_start)
)
SELECT metric, window_start + INTERVAL 30 SECOND AS first_start,
       next_start - INTERVAL 30 SECOND AS last_start,
       date_diff('second', window_start, next_start) // 30 - 1 AS n_windows,
       n_windows - n_spoiled AS n_empty
FROM neighbours
WHERE n_windows > 0
