-- Uses: archive_windows, table_rules
WITH means AS (
    SELECT window_start, avg(temperature) AS t_avg, avg(humidity) AS h_avg,
           avg(temperature) FILTER (received_at < window_start + INTERVAL 70 SECOND) AS t_prompt,
           avg(humidity) FILTER (received_at < window_start + INTERVAL 70 SECOND) AS h_prompt
    FROM archive_windows
    GROUP BY window_start
), judged AS (
    SELECT means.*, code,
           bool_or(t_low < t_avg AND t_avg < t_high OR h_low < h_avg AND h_avg < h_high) IS TRUE
               AS in_full,
           bool_or(
               t_low < t_prompt AND t_prompt < t_high OR h_low < h_prompt AND h_prompt < h_high
           ) IS TRUE AS promptly
    FROM means, table_rules
    WHERE code IS NOT NULL
    GROUP BY ALL
)
SELECT window_start, code, if(in_full, 'missed', 'spurious') AS verdict, t_avg, h_avg, t_prompt,
       h_prompt
FROM judged
WHERE in_full <> promptly
