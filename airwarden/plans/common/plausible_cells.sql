-- Each sensor's hourly mean of the valid temperatures that are timed close to their arrival.
SELECT sensor_id, date_trunc('hour', ts) AS hour_start, avg(temperature) AS cell
FROM readings
WHERE sensor_id IS NOT NULL AND abs(temperature) < 300
  AND abs(epoch_us(ts) - epoch_us(received_at)) <= 3600000000
GROUP BY ALL
