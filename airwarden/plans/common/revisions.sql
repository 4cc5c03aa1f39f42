-- The revisions of the rule file, numbered from the oldest.
SELECT revision_id, saved_at, row_number() OVER history AS version, count(*) OVER () AS n_versions,
       lag(revision_id) OVER history AS predecessor, lead(saved_at) OVER history AS replaced_at
FROM rule_files
WINDOW history AS (ORDER BY saved_at, revision_id)
