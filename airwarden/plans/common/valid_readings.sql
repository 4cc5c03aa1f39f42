-- The archive with null in place of every invalid value.
SELECT * REPLACE (
    CASE WHEN abs(temperature) < 300 THEN temperature END AS temperature,
    CASE WHEN humidity BETWEEN 0 AND 100 THEN humidity END AS humidity
)
FROM readings
