SELECT id_estacion, fecha_carg AS fecha_hora_medicion, so2, no2, o3, co, pm10, pm25, min(loaded_at) AS first_loaded_at
FROM ${dated_readings}
WHERE loaded_at <= fecha_carg + INTERVAL 48 HOURS
GROUP BY ALL
