WITH judged AS (
    SELECT *, coalesce(list_has_any([so2, no2, o3, co, pm10, pm25], [-999, 9999]), false)
              OR fecha_carg NOT BETWEEN loaded_at - INTERVAL 365 DAYS AND loaded_at AS withdrawn
    FROM ${dated_readings}
), placed AS (
    SELECT *, unnest([{mart: 'hourly', start: fecha_hora, anio: year(fecha)},
                      {mart: 'daily', start: fecha::TIMESTAMPTZ, anio: year(fecha)},
                      {mart: 'weekly', start: inicio_semana::TIMESTAMPTZ, anio: year(fecha)}]) AS period
    FROM judged
), original AS (
    WITH grouped AS (FROM placed) FROM ${period_figures}
), corrected AS (
    WITH grouped AS (FROM placed WHERE NOT withdrawn) FROM ${period_figures}
)
SELECT a.period.mart, a.period.start AS period_start, a.period.anio::INT AS anio, a.id_estacion, a.nombre_estacion,
       if(b.measurements IS NULL, 'deleted', 'updated') AS action,
       a.measurements AS total_before, coalesce(b.measurements, 0) AS total_after,
       a.mean_no2 AS no2_before, b.mean_no2 AS no2_after, a.mean_pm10 AS pm10_before, b.mean_pm10 AS pm10_after,
       a.mean_pm25 AS pm25_before, b.mean_pm25 AS pm25_after
FROM original AS a LEFT JOIN corrected AS b
  ON a.period = b.period AND a.id_estacion = b.id_estacion AND a.nombre_estacion IS NOT DISTINCT FROM b.nombre_estacion
WHERE total_after < total_before
