-- Per "period", station and name in the table "grouped": counts, and means and extremes rounded on exact integers.
WITH exact AS (
    SELECT period, id_estacion, nombre, count(*) AS measurements, count(DISTINCT fecha) AS days,
           [sum(COLUMNS('exact_(.*)')), count(COLUMNS('exact_(.*)'))] AS "ratio_mean_\1",
           [max(COLUMNS('exact_(.*)')), 1] AS "ratio_max_\1",
           [min(COLUMNS('exact_(.*)')), 1] AS "ratio_min_\1"
    FROM grouped
    GROUP BY period, id_estacion, nombre
)
SELECT period, 'Valencia' AS ciudad, id_estacion, nombre AS nombre_estacion, measurements, days,
       [sign(r[1]) * ((abs(r[1]) + r[2] * 5000000) // (r[2] * 10000000)) / 100
        FOR r IN [COLUMNS('ratio_(.*)')]][1] AS "\1"
FROM exact
