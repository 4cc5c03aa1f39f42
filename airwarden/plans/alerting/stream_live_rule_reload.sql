-- Uses: builtin_rules, closed_means, file_rules, file_verdicts, revisions, routes
WITH in_use AS (
    SELECT arg_max(revision_id, version) FILTER (version * 2 <= n_versions + 1) AS at_first,
           arg_max(revision_id, version) AS at_last
    FROM revisions JOIN file_verdicts USING (revision_id)
    WHERE accepted
), rules AS (
    FROM file_rules UNION ALL BY NAME FROM builtin_rules
)
SELECT revision_id, topic, window_start, window_end, t_avg, h_avg, code, message
FROM closed_means
JOIN rules ON t_low < t_avg AND t_avg < t_high OR h_low < h_avg AND h_avg < h_high
JOIN routes USING (code)
JOIN in_use ON revision_id IS NOT DISTINCT FROM if(closed_early, at_first, at_last)
