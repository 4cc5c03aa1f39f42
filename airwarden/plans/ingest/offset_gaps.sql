SELECT topic, partition_id, record_offset + 1 AS first_missing,
       lead(record_offset) OVER offsets - 1 AS last_missing,
       lead(record_offset) OVER offsets - record_offset - 1 AS n_missing,
       appended_at AS before_at, lead(appended_at) OVER offsets AS after_at
FROM reading_records
WINDOW offsets AS (PARTITION BY topic, partition_id ORDER BY record_offset)
QUALIFY n_missing > 0
