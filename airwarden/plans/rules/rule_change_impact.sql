-- Uses: archive_means, file_rules, revisions
WITH compared AS (
    SELECT edit.revision_id, code, window_start,
           bool_or(rule.revision_id = edit.predecessor) AS fired_before,
           bool_or(rule.revision_id = edit.revision_id) AS fires_now
    FROM revisions AS edit
    JOIN file_rules AS rule ON rule.revision_id IN (edit.revision_id, edit.predecessor)
    LEFT JOIN archive_means ON t_low < t_avg AND t_avg < t_high OR h_low < h_avg AND h_avg < h_high
    WHERE edit.predecessor IS NOT NULL AND code IS NOT NULL
    GROUP BY edit.revision_id, code, window_start
)
SELECT revision_id, code,
       count(window_start) FILTER (fires_now AND NOT fired_before) AS n_gained,
       count(window_start) FILTER (fired_before AND NOT fires_now) AS n_lost,
       count(window_start) FILTER (fired_before AND fires_now) AS n_kept
FROM compared
GROUP BY ALL
