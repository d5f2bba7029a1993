WITH grouped AS (
    SELECT * REPLACE ('' AS nombre), fecha_hora AS period FROM ${reportable_readings}
), hours AS (
    FROM (SELECT id_estacion, period::DATE AS fecha, mean_no2 AS no2, mean_pm10 AS pm10, mean_so2 AS so2
          FROM ${period_figures})
    UNPIVOT (mean FOR pollutant IN (no2, pm10, so2))
), means AS (
    SELECT id_estacion, fecha, pollutant, 'hour' AS period, mean FROM hours
    UNION ALL
    SELECT id_estacion, fecha, pollutant, 'day', sum(round(mean * 100)) / (count(*) * 100)
    FROM hours GROUP BY id_estacion, fecha, pollutant HAVING count(*) >= 18
), limits (pollutant, period, limit_value, allowed) AS (
    VALUES ('no2', 'hour', 200, 18), ('pm10', 'day', 50, 35), ('so2', 'hour', 350, 24), ('so2', 'day', 125, 3)
), dropped AS (
    SELECT id_estacion, fecha, pollutant, period, NULL AS mean
    FROM (FROM (SELECT objectid AS id_estacion, fecha_carg::DATE AS fecha, no2, pm10, so2 FROM bronze_readings)
          UNPIVOT (sent FOR pollutant IN (no2, pm10, so2)))
    JOIN limits USING (pollutant)
    WHERE fecha IS NOT NULL AND (NOT isfinite(sent) OR sent < 0 OR sent = 9999)
)
SELECT id_estacion, year(fecha)::INT AS anio, pollutant, period, limit_value, allowed, count(mean) AS valid_periods,
       count(*) FILTER (mean > limit_value) AS exceedances, max(mean) AS highest_mean,
       count(*) - count(mean) AS dropped_values, exceedances > allowed AS breached
FROM (FROM means UNION ALL FROM dropped) JOIN limits USING (pollutant, period)
GROUP BY id_estacion, anio, pollutant, period, limit_value, allowed
