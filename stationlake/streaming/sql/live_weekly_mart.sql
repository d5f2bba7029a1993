WITH loads AS (
    SELECT inicio_semana AS sunday, year(fecha) AS in_year, objectid, nombre, max(loaded_at) AS last_loaded_at
    FROM ${dated_readings} GROUP BY ALL
)
SELECT mart.*, last_loaded_at
FROM ${weekly_mart} AS mart
JOIN loads ON sunday = inicio_semana AND in_year = anio AND objectid = id_estacion
          AND nombre IS NOT DISTINCT FROM nombre_estacion
