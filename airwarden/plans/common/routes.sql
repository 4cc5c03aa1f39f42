-- The topic of each routed code.
SELECT * FROM (VALUES
    ('101', 'humidity_alerts'), ('102', 'humidity_alerts'),
    ('103', 'temperature_alerts'), ('104', 'temperature_alerts')
) AS routes(code, topic)
