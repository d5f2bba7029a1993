SELECT id_estacion, fecha_carg AS fecha_hora_medicion, nombre AS nombre_estacion, pm25, no2,
       ${pm25_band} AS clasificacion_pm25, ${no2_band} AS clasificacion_no2,
       fecha_carg + INTERVAL 3 HOURS < (SELECT max(loaded_at) FROM bronze_readings) AS stale
FROM ${dated_readings}
WHERE fecha_carg <= loaded_at
QUALIFY row_number() OVER (
    PARTITION BY id_estacion ORDER BY fecha_carg DESC, loaded_at DESC, pm25 DESC, no2 DESC, nombre DESC) = 1
