-- The built-in rules.
SELECT * FROM (VALUES
    (0, 40, -999, -999, '101', 'It''s too dry'),
    (60, 100, -999, -999, '102', 'It''s too wet'),
    (-999, -999, -300, 30, '103', 'It''s too cold'),
    (-999, -999, 40, 300, '104', 'It''s too hot')
) AS rules(h_low, h_high, t_low, t_high, code, message)
