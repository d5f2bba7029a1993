WITH bad_hours AS (
    SELECT id_estacion, fecha_hora, avg(pm25) AS mean, sum(exact_pm25) > 35000000000 * count(pm25) AS dangerous
    FROM ${plausible_readings}
    GROUP BY id_estacion, fecha_hora
    HAVING sum(exact_pm25) > 25000000000 * count(pm25)
), marked AS (
    SELECT *, lag(fecha_hora) OVER (PARTITION BY id_estacion ORDER BY fecha_hora)
                  IS DISTINCT FROM fecha_hora - INTERVAL 1 HOUR AS opens
    FROM bad_hours
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY id_estacion ORDER BY fecha_hora) AS episode FROM marked
)
SELECT id_estacion, min(fecha_hora) AS first_hour, max(fecha_hora) AS last_hour, count(*) AS hours,
       avg(mean) AS mean_pm25, max(mean) AS peak_pm25, count(*) FILTER (dangerous) AS dangerous_hours
FROM numbered
GROUP BY id_estacion, episode
HAVING count(*) >= 3
