WITH marts AS (
    SELECT 'hourly' AS mart, fecha_hora AS period_start, * FROM ${hourly_mart}
    UNION ALL BY NAME
    SELECT 'daily' AS mart, fecha_medicion::TIMESTAMPTZ AS period_start, * FROM ${daily_mart}
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY mart, period_start, id_estacion) AS copies FROM marts
), ranged AS (
    FROM marts UNPIVOT (observed FOR column_name IN (promedio_diario_no2, promedio_diario_pm10, promedio_diario_pm25))
)
SELECT mart, 'accepted_range' AS test, column_name, period_start, id_estacion, nombre_estacion, observed,
       'warn' AS severity
FROM ranged WHERE observed NOT BETWEEN 0 AND if(column_name LIKE '%pm10', 600, 500)
UNION ALL
SELECT mart, 'not_null', 'nombre_estacion', period_start, id_estacion, nombre_estacion, NULL, 'error'
FROM counted WHERE nombre_estacion IS NULL
UNION ALL
SELECT mart, 'unique_combination', '*', period_start, id_estacion, nombre_estacion, NULL, 'error'
FROM counted WHERE copies > 1
