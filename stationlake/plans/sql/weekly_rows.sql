-- The weekly mart of the dated readings in the table "source".
WITH grouped AS (
    SELECT *, {'sunday': inicio_semana, 'number': strftime(fecha, '%U')::INT, 'year': year(fecha)::INT} AS period
    FROM source
)
SELECT period.sunday AS inicio_semana, period.sunday + 6 AS fin_semana, period.number AS numero_semana,
       period.year AS anio, id_estacion, nombre_estacion, ciudad,
       mean_no2 AS promedio_semanal_no2, mean_pm10 AS promedio_semanal_pm10, mean_pm25 AS promedio_semanal_pm25,
       mean_so2 AS promedio_semanal_so2, mean_o3 AS promedio_semanal_ozono, mean_co AS promedio_semanal_co,
       max_pm25 AS maximo_pm25_semana, max_pm10 AS maximo_pm10_semana, max_no2 AS maximo_no2_semana,
       min_pm25 AS minimo_pm25_semana, min_pm10 AS minimo_pm10_semana, min_no2 AS minimo_no2_semana,
       measurements AS total_mediciones_semana, days AS dias_con_datos,
       if(total IS NULL, 'Sin Datos',
          ['Semana Buena', 'Semana Moderada', 'Semana Pobre', 'Semana Muy Contaminada'][
              1 + len([bound FOR bound IN [10, 15, 25] IF total > bound * n * 1000000000])]) AS clasificacion_semana
FROM ${period_figures}
JOIN (SELECT period AS week, id_estacion AS station, nombre, sum(exact_pm25) AS total, count(pm25)::HUGEINT AS n
      FROM grouped GROUP BY ALL)
  ON period = week AND id_estacion = station AND nombre_estacion IS NOT DISTINCT FROM nombre
