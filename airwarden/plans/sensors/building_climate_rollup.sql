-- Uses: valid_readings
SELECT CASE grouping(building_id, floor_no) WHEN 0 THEN 'floor' WHEN 1 THEN 'building'
           ELSE 'all' END AS grain,
       ts::DATE AS reading_day, building_id, floor_no,
       count(*) AS n_readings, count(DISTINCT sensor_id) AS n_sensors,
       avg(temperature) AS t_avg, max(temperature) AS t_max,
       avg(humidity) AS h_avg, max(humidity) AS h_max
FROM valid_readings LEFT JOIN sensors USING (sensor_id)
WHERE ts IS NOT NULL
GROUP BY reading_day, ROLLUP (building_id, floor_no)
