-- The rule table, without the NaN bounds that SQL would rank above every mean.
SELECT row_number() OVER () AS rule_no, id, code, message,
       humidity_min AS h_low, if(isnan(humidity_max), NULL, humidity_max) AS h_high,
       temperature_min AS t_low, if(isnan(temperature_max), NULL, temperature_max) AS t_high
FROM alert_rules
