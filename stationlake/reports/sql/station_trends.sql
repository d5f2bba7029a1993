WITH days AS (
    SELECT id_estacion, pollutant[7:] AS pollutant, fecha,
           (sum(billionths) + count(*) * 5000000) // (count(*) * 10000000) AS hundredths
    FROM (FROM (SELECT id_estacion, fecha, fecha_hora, COLUMNS('exact_.*') FROM ${dated_readings})
          UNPIVOT (billionths FOR pollutant IN (exact_so2, exact_no2, exact_o3, exact_co, exact_pm10, exact_pm25)))
    WHERE billionths >= 0 AND billionths < 9999000000000
    GROUP BY id_estacion, pollutant, fecha HAVING count(DISTINCT fecha_hora) >= 18
), series AS (
    SELECT id_estacion, pollutant, sum(t)::BIGINT AS n, (n * (n - 1) * (2 * n + 5) - sum(t * (t - 1) * (2 * t + 5))) / 18 AS v
    FROM (SELECT id_estacion, pollutant, count(*) AS t FROM days GROUP BY id_estacion, pollutant, hundredths)
    GROUP BY id_estacion, pollutant HAVING n >= 7
), pairs AS (
    SELECT id_estacion, pollutant, median((b.hundredths - a.hundredths) / 100 / (b.fecha - a.fecha)) AS slope_per_day,
           sum(sign(b.hundredths - a.hundredths))::BIGINT AS kendall_s
    FROM days AS a JOIN days AS b USING (id_estacion, pollutant)
    WHERE a.fecha < b.fecha
    GROUP BY id_estacion, pollutant
)
SELECT id_estacion, pollutant, n AS days, slope_per_day, kendall_s,
       if(v = 0, 0, (kendall_s - sign(kendall_s)) / sqrt(v)) AS z,
       CASE WHEN z > 1.96 THEN 'rising' WHEN z < -1.96 THEN 'falling' ELSE 'none' END AS trend
FROM series JOIN pairs USING (id_estacion, pollutant)
