SELECT id_estacion, dayofweek(fecha)::INT + 1 AS dia_semana, hour(fecha_carg)::INT AS hora_del_dia,
       count(*) AS row_count, count(DISTINCT fecha) AS days, avg(no2) AS mean_no2, avg(pm25) AS mean_pm25,
       avg(no2) / nullif(any_value(station_no2), 0) AS no2_ratio
FROM (SELECT *, avg(no2) OVER (PARTITION BY id_estacion) AS station_no2 FROM ${plausible_readings})
GROUP BY ALL
