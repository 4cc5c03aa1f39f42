WITH points AS (
    SELECT sensor_id, ts, max(temperature) AS heat
    FROM readings
    WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND abs(temperature) < 300
    GROUP BY ALL
), states AS (
    SELECT *, last_value(CASE WHEN heat > 40 THEN true WHEN heat < 38 THEN false END IGNORE NULLS)
              OVER (PARTITION BY sensor_id ORDER BY ts) IS TRUE AS is_on
    FROM points
), ended AS (
    SELECT *,
           min(ts) FILTER (NOT is_on) OVER (PARTITION BY sensor_id ORDER BY ts DESC) AS cleared_at
    FROM states
)
SELECT sensor_id, min(ts) AS raised_at, cleared_at, count(*) AS n_points, max(heat) AS peak
FROM ended
WHERE is_on
GROUP BY ALL
