-- The readings topic, decoded.
-- Uses: reading_objects
SELECT topic, partition_id, record_offset, appended_at, record_key, payload, body,
       CASE WHEN json_type(body, '$.sensor_id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(body ->> 'sensor_id' AS INTEGER) END AS sensor_id,
       CASE WHEN json_type(body, '$.timestamp') IN ('BIGINT', 'UBIGINT')
            THEN try(make_timestamp((body ->> 'timestamp')::BIGINT * 1000000))
            WHEN NOT regexp_full_match(body ->> 'timestamp',
                '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d|T\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?)'
            ) THEN NULL
            WHEN regexp_matches(body ->> 'timestamp', 'T.*[Z+-]')
            THEN make_timestamp(epoch_us(try_cast(body ->> 'timestamp' AS TIMESTAMPTZ)))
            ELSE try_cast(body ->> 'timestamp' AS TIMESTAMP) END AS ts,
       CASE WHEN json_type(body, '$.temperature') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              OR (body ->> 'temperature') IN ('NaN', 'Infinity', '-Infinity')
            THEN (body ->> 'temperature')::DOUBLE END AS temperature,
       CASE WHEN json_type(body, '$.humidity') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              OR (body ->> 'humidity') IN ('NaN', 'Infinity', '-Infinity')
            THEN (body ->> 'humidity')::DOUBLE END AS humidity
FROM reading_objects
