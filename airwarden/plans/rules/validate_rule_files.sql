-- Uses: file_verdicts
SELECT revision_id, header_ok, n_rules, n_bad_lines, n_dead, n_unrouted, accepted FROM file_verdicts
