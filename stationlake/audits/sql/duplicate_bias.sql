WITH readings AS ${dated_readings},
instants AS (
    SELECT id_estacion, fecha, fecha_carg, count(*) AS copies, avg(pm25) AS pm25,
           count(DISTINCT [so2, no2, o3, co, pm10, pm25]) AS versions
    FROM readings GROUP BY ALL
), days AS (
    SELECT id_estacion, fecha, count(*) AS row_count, avg(pm25) AS mean_all_rows FROM readings GROUP BY ALL
)
SELECT id_estacion, fecha, row_count, count(*) AS instants, count(*) FILTER (copies > 1) AS repeated_instants,
       count(*) FILTER (versions > 1) AS conflicting_instants, mean_all_rows, avg(pm25) AS mean_per_instant
FROM instants JOIN days USING (id_estacion, fecha)
GROUP BY ALL
