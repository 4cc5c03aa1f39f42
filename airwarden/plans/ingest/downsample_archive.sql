-- Uses: valid_readings
SELECT tier, sensor_id, date_trunc(tier, ts) AS bucket_start, count(*) AS n_readings,
       count(temperature) AS t_count, min(temperature) AS t_min, max(temperature) AS t_max,
       avg(temperature) AS t_avg,
       count(humidity) AS h_count, min(humidity) AS h_min, max(humidity) AS h_max,
       avg(humidity) AS h_avg
FROM valid_readings, (VALUES ('hour'), ('day')) AS tiers(tier)
WHERE sensor_id IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
