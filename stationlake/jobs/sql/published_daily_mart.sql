SELECT *, ((promedio_diario_no2 NOT BETWEEN 0 AND 500) IS TRUE)::INT
          + ((promedio_diario_pm10 NOT BETWEEN 0 AND 600) IS TRUE)::INT
          + ((promedio_diario_pm25 NOT BETWEEN 0 AND 500) IS TRUE)::INT AS warnings
FROM ${daily_mart}
QUALIFY count(*) OVER (PARTITION BY fecha_medicion, id_estacion) = 1 AND nombre_estacion IS NOT NULL
