WITH days AS (
    SELECT id_estacion, fecha, avg(pm25) AS mean FROM ${plausible_readings} WHERE pm25 IS NOT NULL GROUP BY ALL
)
SELECT own.id_estacion, own.fecha, own.mean AS own_pm25, count(*) AS neighbours, median(other.mean) AS neighbour_pm25,
       own.mean / nullif(median(other.mean), 0) AS ratio
FROM days AS own
JOIN ${neighbour_pairs} AS pairs USING (id_estacion)
JOIN days AS other ON other.id_estacion = pairs.neighbour AND other.fecha = own.fecha
GROUP BY own.id_estacion, own.fecha, own.mean
HAVING count(*) >= 2
