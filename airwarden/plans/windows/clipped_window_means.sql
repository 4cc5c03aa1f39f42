-- Uses: archive_windows
WITH RECURSIVE passes AS (
    SELECT window_start, count(*) AS n_values, avg(temperature) AS t_avg,
           list(temperature) AS kept, 0 AS pass_no
    FROM archive_windows
    WHERE isfinite(temperature)
    GROUP BY window_start
    UNION ALL
    SELECT window_start, n_values, t_avg,
           [value FOR value IN kept IF abs(value - mean) <= reach] AS still_kept, pass_no + 1
    FROM (
        SELECT *, list_avg(kept) AS mean, 3 * list_stddev_pop(kept) + 0.000001 AS reach FROM passes
    )
    WHERE pass_no < 5 AND len(still_kept) < len(kept)
)
SELECT window_start, n_values, t_avg, len(kept) AS n_kept, list_avg(kept) AS t_clipped,
       pass_no AS n_rounds
FROM passes
QUALIFY pass_no = max(pass_no) OVER (PARTITION BY window_start)
