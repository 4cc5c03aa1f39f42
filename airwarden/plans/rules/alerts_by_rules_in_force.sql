-- Uses: archive_means, file_rules, revisions, routes
SELECT window_start, revision_id, topic, code, message, t_avg, h_avg
FROM archive_means
JOIN revisions ON saved_at <= window_end AND (replaced_at IS NULL OR window_end < replaced_at)
JOIN file_rules USING (revision_id)
JOIN routes USING (code)
WHERE t_low < t_avg AND t_avg < t_high OR h_low < h_avg AND h_avg < h_high
