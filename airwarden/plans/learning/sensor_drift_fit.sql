-- Uses: plausible_cells
WITH departures AS (
    SELECT *, cell - median(cell) OVER (PARTITION BY hour_start) AS departure FROM plausible_cells
)
SELECT sensor_id, count(*) AS n_hours,
       regr_slope(departure, epoch(hour_start) / 3600) * 24 AS drift_per_day,
       abs(drift_per_day) > 0.75 AS drifting
FROM departures
GROUP BY sensor_id
HAVING count(*) >= 12
