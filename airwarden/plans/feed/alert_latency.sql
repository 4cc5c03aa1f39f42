-- Uses: topic_alerts
WITH alerts AS (
    SELECT topic,
           floor((epoch_us(min(emitted_at)) - epoch_us(window_end)) / 1000)::BIGINT AS latency
    FROM topic_alerts
    WHERE window_end IS NOT NULL AND code IS NOT NULL AND emitted_at IS NOT NULL
    GROUP BY topic, window_end, code
)
SELECT topic, count(*) AS n_alerts,
       list_sort(list(latency))[(count(*) + 1) // 2] AS p50_ms,
       list_sort(list(latency))[(95 * count(*) + 99) // 100] AS p95_ms,
       max(latency) AS max_ms, count(*) FILTER (latency > 60000) AS n_slow
FROM alerts
GROUP BY topic
