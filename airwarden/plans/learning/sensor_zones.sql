WITH RECURSIVE housed AS (
    SELECT sensor_id, building_id FROM sensors WHERE building_id IS NOT NULL
), cells AS (
    SELECT sensor_id, building_id, date_trunc('hour', ts) AS hour_start, avg(temperature) AS cell
    FROM readings JOIN housed USING (sensor_id)
    WHERE abs(temperature) < 300
    GROUP BY ALL
), links AS (
    SELECT a.sensor_id, b.sensor_id AS other
    FROM cells AS a JOIN cells AS b USING (building_id, hour_start)
    WHERE a.sensor_id <> b.sensor_id
    GROUP BY a.sensor_id, b.sensor_id
    HAVING count(*) >= 24 AND min(a.cell) < max(a.cell) AND min(b.cell) < max(b.cell)
       AND corr(a.cell, b.cell) >= 0.95
), reach AS (
    SELECT sensor_id, sensor_id AS reached FROM housed
    UNION
    SELECT reach.sensor_id, other FROM reach JOIN links ON links.sensor_id = reached
), zones AS (
    SELECT sensor_id, min(reached) AS zone_id, count(*) AS zone_size FROM reach GROUP BY ALL
)
SELECT sensor_id, building_id, zone_id, zone_size, count(other) AS n_links
FROM housed JOIN zones USING (sensor_id) LEFT JOIN links USING (sensor_id)
GROUP BY ALL
