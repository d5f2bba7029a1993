WITH candidates AS (
    SELECT id_estacion, loaded_at, fecha_carg, pm25, ${pm25_band} AS band
    FROM ${plausible_readings}
    WHERE pm25 IS NOT NULL AND fecha_carg <= loaded_at
    QUALIFY row_number() OVER (PARTITION BY id_estacion, loaded_at ORDER BY fecha_carg DESC, pm25 DESC) = 1
), accepted AS (
    FROM candidates
    QUALIFY (fecha_carg > max(fecha_carg) OVER (
        PARTITION BY id_estacion ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT FALSE
)
SELECT id_estacion, loaded_at, fecha_carg AS fecha_hora_medicion, pm25,
       lag(band) OVER (PARTITION BY id_estacion ORDER BY loaded_at) AS previous_band, band
FROM accepted
QUALIFY band IS DISTINCT FROM previous_band
