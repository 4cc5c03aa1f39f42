-- The non-empty lines of every rule file, split into cells. Line 1 is the header.
WITH files AS (
    SELECT revision_id,
           [line FOR line IN regexp_split_to_array(csv_text, '\r?\n') IF line <> ''] AS lines
    FROM rule_files
), lines AS (
    SELECT revision_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files
)
SELECT revision_id, line_no, [
    nullif(CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
    FOR cell IN regexp_extract_all(line || ',', '((?:[^,"]|"[^"]*")*),', 1)
] AS cells
FROM lines
