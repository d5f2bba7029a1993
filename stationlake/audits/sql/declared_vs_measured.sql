WITH judged AS (
    SELECT objectid, pollutant, isfinite(amount) IS TRUE AS measured,
           list_contains([replace(lower(trim(entry, ' ')), '.', '') FOR entry IN string_split(parametros, ',')],
                         pollutant) IS TRUE AS declared
    FROM bronze_readings UNPIVOT INCLUDE NULLS (amount FOR pollutant IN (so2, no2, o3, co, pm10, pm25))
)
SELECT objectid AS id_estacion, pollutant,
       count(*) FILTER (declared) AS declared_rows, count(*) FILTER (measured) AS measured_rows,
       count(*) FILTER (declared AND NOT measured) AS missing_rows,
       count(*) FILTER (measured AND NOT declared) AS undeclared_rows,
       avg(measured::INT) FILTER (declared) AS capture
FROM judged
GROUP BY ALL
