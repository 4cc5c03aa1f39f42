-- Uses: file_rules
SELECT revision_id, rule_id, humidity_min, humidity_max, temperature_min, temperature_max, code,
       message
FROM file_rules
