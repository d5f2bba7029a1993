WITH days AS (
    SELECT unnest(generate_series(min(loaded_at)::DATE, max(loaded_at)::DATE, INTERVAL 1 DAY))::DATE AS fecha
    FROM bronze_readings
), stations AS (
    SELECT DISTINCT objectid AS id_estacion FROM bronze_readings
)
SELECT id_estacion, fecha, count(DISTINCT fecha_hora) AS hours_reported,
       count(DISTINCT fecha_hora) FILTER (no2 IS NOT NULL) AS hours_no2,
       count(DISTINCT fecha_hora) FILTER (pm10 IS NOT NULL) AS hours_pm10,
       count(DISTINCT fecha_hora) FILTER (pm25 IS NOT NULL) AS hours_pm25,
       hours_reported >= 18 AS complete
FROM (FROM stations, days) LEFT JOIN ${dated_readings} USING (id_estacion, fecha)
GROUP BY id_estacion, fecha
