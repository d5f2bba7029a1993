WITH source AS ${dated_readings}
SELECT id_estacion,
       CASE WHEN lat_type IN ('BOOLEAN', 'VARCHAR') AND lat IS NULL THEN 'not_numeric'
            WHEN lon_type IN ('BOOLEAN', 'VARCHAR') AND lon IS NULL THEN 'not_numeric'
            WHEN lat IS NULL OR lon IS NULL THEN 'missing'
            WHEN abs(lat) > 90 OR abs(lon) > 180 THEN 'out_of_range'
            WHEN lat = 0 AND lon = 0 THEN 'zero_point'
            ELSE 'ok' END AS problem,
       count(*) AS row_count, min(fecha_carg) AS first_seen, max(fecha_carg) AS last_seen
FROM ${located_readings}
GROUP BY ALL
