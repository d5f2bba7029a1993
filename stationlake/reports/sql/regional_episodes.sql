WITH RECURSIVE nodes AS (
    SELECT id_estacion, fecha, avg(pm25) AS mean, row_number() OVER (ORDER BY fecha, id_estacion) AS node
    FROM ${plausible_readings}
    GROUP BY id_estacion, fecha
    HAVING sum(exact_pm25) > 25000000000 * count(pm25)
), links AS (
    SELECT a.node, b.node AS linked
    FROM nodes AS a JOIN nodes AS b ON a.id_estacion = b.id_estacion AND abs(a.fecha - b.fecha) = 1
    UNION ALL
    SELECT a.node, b.node
    FROM nodes AS a
    JOIN ${neighbour_pairs} AS pairs USING (id_estacion)
    JOIN nodes AS b ON b.id_estacion = pairs.neighbour AND b.fecha = a.fecha
), reached (origin, node) AS (
    SELECT node, node FROM nodes WHERE node NOT IN (SELECT node FROM links WHERE linked < node)
    UNION
    SELECT origin, linked FROM reached JOIN links USING (node)
)
SELECT min(fecha) AS first_date, arg_min(id_estacion, node) AS first_station, max(fecha) AS last_date,
       count(DISTINCT id_estacion) AS stations, count(*) AS station_days, max(mean) AS peak_pm25
FROM nodes JOIN (SELECT node, min(origin) AS event FROM reached GROUP BY node) USING (node)
GROUP BY event
