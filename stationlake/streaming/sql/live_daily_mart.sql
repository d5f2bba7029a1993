WITH loads AS (SELECT fecha, objectid, nombre, max(loaded_at) AS last_loaded_at FROM ${dated_readings} GROUP BY ALL)
SELECT mart.*, last_loaded_at
FROM ${daily_mart} AS mart
JOIN loads ON fecha = fecha_medicion AND objectid = id_estacion AND nombre IS NOT DISTINCT FROM nombre_estacion
