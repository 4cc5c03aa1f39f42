-- Reading records with `body`, the payload if it is a whole JSON object.
SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS body
FROM (SELECT *, try(decode(payload)) AS text FROM reading_records)
