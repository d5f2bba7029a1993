WITH station_days AS (
    SELECT inicio_semana, id_estacion, fecha,
           coalesce(nullif(lower(trim(tipozona, ' ')), ''), 'unknown') AS tipo_zona,
           coalesce(nullif(lower(trim(tipoemisio, ' ')), ''), 'unknown') AS tipo_emision,
           avg(no2) AS no2, avg(pm25) AS pm25
    FROM ${plausible_readings}
    GROUP BY ALL
)
SELECT inicio_semana, ['both', 'zone', 'emission', 'all'][1 + grouping(tipo_zona, tipo_emision)] AS level,
       tipo_zona, tipo_emision, count(DISTINCT id_estacion) AS stations, count(*) AS units,
       avg(no2) AS mean_no2, avg(pm25) AS mean_pm25
FROM station_days
GROUP BY inicio_semana, CUBE (tipo_zona, tipo_emision)
