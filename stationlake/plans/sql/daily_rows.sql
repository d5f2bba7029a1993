-- The daily mart of the dated readings in the table "source".
WITH grouped AS (SELECT *, fecha AS period FROM source)
SELECT period AS fecha_medicion, ciudad, id_estacion, nombre_estacion,
       mean_no2 AS promedio_diario_no2, mean_pm10 AS promedio_diario_pm10, mean_pm25 AS promedio_diario_pm25,
       max_no2 AS pico_no2, max_pm10 AS pico_pm10, measurements AS total_mediciones_dia
FROM ${period_figures}
