WITH declared (mart, test, column_names) AS (VALUES
    ('hourly', 'not_null', ['fecha_hora', 'ciudad', 'id_estacion', 'nombre_estacion', 'total_mediciones_hora']),
    ('hourly', 'accepted_values', ['ciudad']),
    ('hourly', 'unique_combination', ['*']),
    ('daily', 'not_null', ['fecha_medicion', 'ciudad', 'id_estacion', 'nombre_estacion', 'total_mediciones_dia']),
    ('daily', 'accepted_values', ['ciudad']),
    ('daily', 'unique_combination', ['*']),
    ('daily', 'accepted_range', ['promedio_diario_no2', 'promedio_diario_pm10', 'promedio_diario_pm25'])
), counted AS (
    SELECT mart, test, column_name,
           if(test = 'unique_combination', count(DISTINCT (period_start, id_estacion)), count(*)) AS found
    FROM ${mart_test_failures}
    GROUP BY mart, test, column_name
)
SELECT mart, test, column_name, if(test = 'accepted_range', 'warn', 'error') AS severity,
       coalesce(found, 0) AS failures, if(found IS NULL, 'pass', severity) AS status
FROM (SELECT mart, test, unnest(column_names) AS column_name FROM declared)
LEFT JOIN counted USING (mart, test, column_name)
