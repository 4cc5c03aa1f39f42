-- The verdict on every rule file.
-- Uses: file_rules, routes
WITH counts AS (
    SELECT revision_id, count(*) AS n_rules,
           count(*) FILTER (len(cells) <> 7 OR list_count(cells[1:5]) > list_count(
               [rule_id, humidity_min, humidity_max, temperature_min, temperature_max]
           )) AS n_bad_lines,
           count(*) FILTER ((t_low < t_high OR h_low < h_high) IS NOT TRUE) AS n_dead,
           count(*) FILTER (topic IS NULL) AS n_unrouted
    FROM file_rules LEFT JOIN routes USING (code)
    GROUP BY revision_id
), headers AS (
    SELECT revision_id FROM rule_lines
    WHERE line_no = 1 AND cells = [
        'id', 'humidity_min', 'humidity_max', 'temperature_min', 'temperature_max', 'code',
        'message'
    ]
), verdicts AS (
    SELECT revision_id, revision_id IN (FROM headers) AS header_ok,
           coalesce(n_rules, 0) AS n_rules, coalesce(n_bad_lines, 0) AS n_bad_lines,
           coalesce(n_dead, 0) AS n_dead, coalesce(n_unrouted, 0) AS n_unrouted
    FROM rule_files LEFT JOIN counts USING (revision_id)
)
SELECT *, header_ok AND n_bad_lines = 0 AS accepted FROM verdicts
