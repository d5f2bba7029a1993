-- Dated bronze rows with finite measures, their periods, and each measure as an exact number of billionths.
WITH finite AS (
    SELECT * EXCLUDE (so2, no2, o3, co, pm10, pm25),
           if(isfinite(COLUMNS('^(so2|no2|o3|co|pm10|pm25)$')), COLUMNS('^(so2|no2|o3|co|pm10|pm25)$'), NULL) AS "\1"
    FROM bronze_readings
    WHERE fecha_carg IS NOT NULL
)
SELECT *,
       objectid AS id_estacion,
       date_trunc('hour', fecha_carg) AS fecha_hora,
       fecha_carg::DATE AS fecha,
       fecha_carg::DATE - dayofweek(fecha_carg)::INT AS inicio_semana,
       (COLUMNS('^(so2|no2|o3|co|pm10|pm25)$')::VARCHAR::DECIMAL(27, 9) * 1000000000)::HUGEINT AS "exact_\1"
FROM finite
