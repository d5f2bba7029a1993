-- The hourly mart of the dated readings in the table "source".
WITH grouped AS (SELECT *, fecha_hora AS period FROM source)
SELECT period AS fecha_hora, ciudad, id_estacion, nombre_estacion,
       mean_no2 AS promedio_no2, mean_pm10 AS promedio_pm10, mean_pm25 AS promedio_pm25,
       mean_so2 AS promedio_so2, mean_o3 AS promedio_ozono, mean_co AS promedio_co,
       measurements AS total_mediciones_hora
FROM ${period_figures}
