WITH grouped AS (SELECT * REPLACE ('' AS nombre), fecha_hora AS period FROM ${plausible_readings})
SELECT period AS fecha_hora, count(*) AS stations, count(level) AS stations_pm25, avg(level) AS mean_pm25,
       median(level) AS median_pm25, max(level) AS worst_pm25,
       first(id_estacion ORDER BY level DESC, id_estacion) FILTER (level IS NOT NULL) AS worst_station,
       count(*) FILTER (level > 25) AS stations_over_25
FROM (SELECT period, id_estacion, mean_pm25 AS level FROM ${period_figures})
GROUP BY ALL
