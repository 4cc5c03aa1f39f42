-- Uses: reading_objects
WITH fields AS (
    SELECT appended_at, field.key AS field_name, arg_max(field.type, field.id) AS last_type
    FROM reading_objects, json_each(body) AS field
    GROUP BY topic, partition_id, record_offset, appended_at, field.key
)
SELECT field_name,
       CASE WHEN last_type = 'VARCHAR' THEN 'string'
            WHEN last_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(last_type) END AS json_kind,
       field_name IN ('sensor_id', 'timestamp', 'temperature', 'humidity') AS declared,
       count(*) AS n_records, min(appended_at) AS first_seen, max(appended_at) AS last_seen
FROM fields
GROUP BY ALL
