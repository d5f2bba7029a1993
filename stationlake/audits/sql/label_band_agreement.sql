SELECT estado_calidad_aire, clasificacion_pm25, clasificacion_no2, count(*) AS row_count,
       count(DISTINCT id_estacion) AS stations,
       count(*) / sum(count(*)) OVER (PARTITION BY estado_calidad_aire) AS share_of_label
FROM ${detail_mart}
GROUP BY estado_calidad_aire, clasificacion_pm25, clasificacion_no2
