-- Uses: valid_readings
WITH samples AS (
    SELECT sensor_id, metric,
           list_sort(list(value) FILTER (received_at < TIMESTAMP '2025-03-05')) AS train,
           coalesce(list(value) FILTER (received_at >= TIMESTAMP '2025-03-05'), []) AS test
    FROM (UNPIVOT valid_readings ON temperature, humidity INTO NAME metric VALUE value)
    WHERE sensor_id IS NOT NULL
    GROUP BY ALL
), limits AS (
    SELECT *, len(train) AS n_train, train[(n_train + 99) // 100] AS low_limit,
           train[(99 * n_train + 99) // 100] AS high_limit
    FROM samples
)
SELECT sensor_id, metric, n_train, low_limit, high_limit, len(test) AS n_test,
       len([value FOR value IN test IF value < low_limit]) AS n_too_low,
       len([value FOR value IN test IF value > high_limit]) AS n_too_high
FROM limits
WHERE n_train >= 100
