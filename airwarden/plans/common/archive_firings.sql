-- The codes of the rule table that fire in each window of the archive.
-- Uses: archive_means, table_rules
SELECT DISTINCT window_start, code
FROM archive_means JOIN table_rules
    ON t_low < t_avg AND t_avg < t_high OR h_low < h_avg AND h_avg < h_high
WHERE code IS NOT NULL
