-- Uses: topic_alerts
WITH alerts AS (
    SELECT DISTINCT regexp_extract(topic, '(?s)^(.*)\.(\w+)_alerts$', ['site', 'metric']) AS name,
           window_start, code
    FROM topic_alerts
    WHERE code IS NOT NULL
)
SELECT t.name.site AS site, t.window_start AS t_start, t.code AS t_code,
       h.window_start AS h_start, h.code AS h_code
FROM alerts AS t JOIN alerts AS h ON t.name.site = h.name.site
WHERE t.name.metric = 'temperature' AND h.name.metric = 'humidity'
  AND abs(epoch_us(t.window_start) - epoch_us(h.window_start)) < 60000000
