WITH kept AS (
    SELECT * EXCLUDE (loaded_at), count(*) AS copies, min(loaded_at) AS first_load FROM bronze_readings GROUP BY ALL
)
SELECT fecha_carg::DATE AS fecha, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
       count(DISTINCT objectid) AS stations, max(first_load) AS last_loaded_at
FROM kept
GROUP BY ALL
