-- Uses: table_rules
WITH settings(length_s, slide_s) AS (VALUES (60, 30), (60, 60), (300, 60), (900, 300)),
hops AS (SELECT *, unnest(range(length_s // slide_s)) AS hop FROM settings),
means AS (
    SELECT length_s, slide_s, floor(epoch(ts) / slide_s) - hop AS window_no,
           avg(temperature) AS t_avg, avg(humidity) AS h_avg
    FROM readings, hops
    WHERE ts IS NOT NULL
    GROUP BY ALL
), sizes AS (
    SELECT length_s, slide_s, count(window_no) AS n_windows
    FROM settings LEFT JOIN means USING (length_s, slide_s)
    GROUP BY ALL
), fired AS (
    SELECT length_s, slide_s, code, window_no,
           lag(window_no) OVER (PARTITION BY length_s, slide_s, code ORDER BY window_no) AS previous
    FROM means JOIN table_rules
        ON t_low < t_avg AND t_avg < t_high OR h_low < h_avg AND h_avg < h_high
    GROUP BY length_s, slide_s, code, window_no
)
SELECT length_s, slide_s, code, n_windows, count(window_no) AS n_firing,
       count(window_no) FILTER (previous IS DISTINCT FROM window_no - 1) AS n_episodes
FROM (SELECT DISTINCT sizes.*, code FROM sizes, table_rules WHERE code IS NOT NULL)
LEFT JOIN fired USING (length_s, slide_s, code)
GROUP BY ALL
