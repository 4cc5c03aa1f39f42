-- Uses: topic_alerts, table_rules, routes
WITH sited AS (
    SELECT regexp_replace(topic, '\.(temperature|humidity)_alerts$', '') AS site, *
    FROM topic_alerts
    WHERE site <> topic AND window_start IS NOT NULL
), judged AS (
    SELECT site, window_start, routes.code, count(*) AS n_records,
           bool_or(sited.code IS NOT DISTINCT FROM routes.code) AS is_published,
           bool_or(EXISTS (
               FROM table_rules
               WHERE table_rules.code = routes.code
                 AND (t_low < t_avg AND t_avg < t_high OR h_low < h_avg AND h_avg < h_high)
           )) AS is_due
    FROM sited, routes
    GROUP BY ALL
)
SELECT site, window_start, code, if(is_due, 'missing', 'unfounded') AS verdict, n_records
FROM judged
WHERE is_due <> is_published
