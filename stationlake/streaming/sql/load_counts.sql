SELECT date_trunc('hour', loaded_at) AS load_hour, count(*) AS row_count, count(DISTINCT objectid) AS stations,
       count(*) - count(fecha_carg) AS undated, count(*) - count(nombre) AS unnamed,
       count(*) FILTER (len([x FOR x IN [so2, no2, o3, co, pm10, pm25] IF isfinite(x)]) = 0) AS no_measures,
       count(*) FILTER (no2 NOT BETWEEN 0 AND 500 OR pm25 NOT BETWEEN 0 AND 500 OR pm10 NOT BETWEEN 0 AND 600)
           AS out_of_range,
       count(*) FILTER (loaded_at > fecha_carg + INTERVAL 3 HOURS) AS late,
       count(*) FILTER (fecha_carg > loaded_at) AS future
FROM bronze_readings
GROUP BY ALL
