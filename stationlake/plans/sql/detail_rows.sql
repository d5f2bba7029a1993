-- The detail mart of the dated readings in the table "source".
SELECT fecha_carg AS fecha_hora_medicion, fecha_hora AS hora_agrupada, fecha,
       hour(fecha_carg)::INT AS hora_del_dia, dayofweek(fecha_carg)::INT + 1 AS dia_semana,
       id_estacion, nombre AS nombre_estacion, 'Valencia' AS ciudad,
       no2 AS dioxido_nitrogeno, pm10 AS particulas_gruesas, pm25 AS particulas_finas,
       so2 AS dioxido_azufre, o3 AS ozono, co AS monoxido_carbono, calidad_am AS estado_calidad_aire,
       ${pm25_band} AS clasificacion_pm25, ${no2_band} AS clasificacion_no2, loaded_at
FROM source
