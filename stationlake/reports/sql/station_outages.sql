WITH gaps AS (
    SELECT id_estacion, fecha_carg AS gap_start,
           lead(fecha_carg) OVER (PARTITION BY id_estacion ORDER BY fecha_carg) AS gap_end,
           epoch_us(coalesce(gap_end, (SELECT max(loaded_at) FROM bronze_readings))) - epoch_us(fecha_carg) AS micros
    FROM ${dated_readings}
)
SELECT id_estacion, gap_start, gap_end, micros // 1000000 AS gap_seconds, gap_end IS NULL AS ongoing
FROM gaps
WHERE micros > 10800000000
