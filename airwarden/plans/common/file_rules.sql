-- The rules of every rule file.
-- Uses: rule_lines
SELECT revision_id, cells,
       CASE WHEN regexp_full_match(cells[1], '\s*[+-]?\d+\s*')
            THEN try_cast(cells[1] AS INTEGER) END AS rule_id,
       try_cast(cells[2] AS DOUBLE) AS humidity_min, try_cast(cells[3] AS DOUBLE) AS humidity_max,
       try_cast(cells[4] AS DOUBLE) AS temperature_min,
       try_cast(cells[5] AS DOUBLE) AS temperature_max,
       cells[6] AS code, cells[7] AS message,
       humidity_min AS h_low, nullif(humidity_max, 'NaN') AS h_high,
       temperature_min AS t_low, nullif(temperature_max, 'NaN') AS t_high
FROM rule_lines
WHERE line_no > 1
