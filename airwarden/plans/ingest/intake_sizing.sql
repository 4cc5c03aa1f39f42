-- The peak backlog is the greatest excess of arrivals over capacity in any stretch of ticks.
WITH ticks AS (
    SELECT floor(epoch(appended_at) / 10)::BIGINT AS tick, count(*) AS n
    FROM reading_records GROUP BY tick
), totals AS (
    SELECT tick, n, sum(n) OVER (ORDER BY tick)::BIGINT AS n_so_far FROM ticks
)
SELECT max_per_batch, max(closing.n_so_far) AS n_records,
       greatest(0, max(
           closing.n_so_far - opening.n_so_far + opening.n
           - (closing.tick - opening.tick + 1) * max_per_batch
       )) AS peak_backlog,
       ceil(peak_backlog / max_per_batch)::BIGINT * 10 AS peak_wait_s
FROM totals AS opening JOIN totals AS closing ON opening.tick <= closing.tick,
     unnest([10, 30, 100, 1000, 10000, 100000, 1000000]) AS limits(max_per_batch)
GROUP BY max_per_batch
