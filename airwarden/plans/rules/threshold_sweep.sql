-- Uses: archive_means
WITH candidates AS (
    SELECT 'temperature' AS metric, unnest(range(25, 46))::INTEGER AS threshold
    UNION ALL
    SELECT 'humidity', unnest(range(15, 86))::INTEGER
), means AS (
    SELECT 'temperature' AS metric, t_avg AS mean FROM archive_means WHERE isfinite(t_avg)
    UNION ALL
    SELECT 'humidity', h_avg FROM archive_means WHERE isfinite(h_avg)
)
SELECT metric, threshold, count(mean) AS n_windows,
       count(*) FILTER (mean < threshold) AS n_below, count(*) FILTER (mean > threshold) AS n_above
FROM candidates LEFT JOIN means USING (metric)
GROUP BY metric, threshold
