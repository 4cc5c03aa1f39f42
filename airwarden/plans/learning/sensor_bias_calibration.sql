-- Uses: plausible_cells
WITH RECURSIVE fit AS (
    SELECT sensor_id, building_id, hour_start, cell, 0::DOUBLE AS bias, 0 AS iteration
    FROM plausible_cells JOIN sensors USING (sensor_id)
    WHERE building_id IS NOT NULL
    UNION ALL
    SELECT sensor_id, building_id, hour_start, cell,
           avg(cell - level) OVER (PARTITION BY sensor_id), iteration + 1
    FROM (SELECT *, avg(cell - bias) OVER (PARTITION BY building_id, hour_start) AS level FROM fit)
    WHERE iteration < 10
)
SELECT sensor_id, building_id, count(*) AS n_hours, avg(cell) AS raw_mean,
       avg(cell - bias) AS calibrated_mean
FROM fit
WHERE iteration = 10
GROUP BY ALL
