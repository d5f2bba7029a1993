SELECT id_estacion, fecha_hora, count(pm25) OVER past AS hours_pm25, count(pm10) OVER past AS hours_pm10,
       if(hours_pm25 >= 18, avg(pm25) OVER past, NULL) AS pm25_24h,
       if(hours_pm10 >= 18, avg(pm10) OVER past, NULL) AS pm10_24h
FROM ${hourly_means}
WINDOW past AS (PARTITION BY id_estacion ORDER BY fecha_hora RANGE INTERVAL 23 HOURS PRECEDING)
