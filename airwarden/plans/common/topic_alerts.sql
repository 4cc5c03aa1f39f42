-- The alert topics, decoded.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS body
    FROM (SELECT *, try(decode(payload)) AS text FROM alert_records)
), timed AS (
    SELECT objects.*, [
        CASE WHEN json_type(field) IN ('BIGINT', 'UBIGINT')
             THEN make_timestamp(try_cast(field AS BIGINT) * 1000000)
             WHEN NOT regexp_full_match(field ->> '$',
                '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d|T\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?)'
            ) THEN NULL
             WHEN regexp_matches(field ->> '$', 'T.*[Z+-]')
             THEN make_timestamp(epoch_us(try_cast(field ->> '$' AS TIMESTAMPTZ)))
             ELSE try_cast(field ->> '$' AS TIMESTAMP) END
        FOR field IN json_extract(body, ['$.window.start', '$.window.end', '$.timestamp'])
    ] AS times
    FROM objects
)
SELECT topic, partition_id, record_offset, appended_at,
       times[1] AS window_start, times[2] AS window_end,
       CASE WHEN json_type(body, '$.t_avg') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              OR (body ->> 't_avg') IN ('NaN', 'Infinity', '-Infinity')
            THEN (body ->> 't_avg')::DOUBLE END AS t_avg,
       CASE WHEN json_type(body, '$.h_avg') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              OR (body ->> 'h_avg') IN ('NaN', 'Infinity', '-Infinity')
            THEN (body ->> 'h_avg')::DOUBLE END AS h_avg,
       CASE WHEN json_type(body, '$.code') = 'VARCHAR' THEN body ->> 'code' END AS code,
       CASE WHEN json_type(body, '$.message') = 'VARCHAR' THEN body ->> 'message' END AS message,
       times[3] AS emitted_at
FROM timed
