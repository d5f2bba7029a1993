WITH means AS (FROM ${hourly_means} UNPIVOT (mean FOR pollutant IN (no2, o3, pm10, pm25)))
SELECT id_estacion, x.pollutant AS pollutant_x, y.pollutant AS pollutant_y, count(*) AS hours,
       if(count(DISTINCT x.mean) > 1 AND count(DISTINCT y.mean) > 1, corr(y.mean, x.mean), NULL) AS correlation,
       if(count(DISTINCT x.mean) > 1, regr_slope(y.mean, x.mean), NULL) AS slope,
       if(count(DISTINCT x.mean) > 1, regr_intercept(y.mean, x.mean), NULL) AS intercept
FROM means AS x JOIN means AS y USING (id_estacion, fecha_hora)
WHERE x.pollutant < y.pollutant
GROUP BY id_estacion, x.pollutant, y.pollutant
HAVING count(*) >= 24
