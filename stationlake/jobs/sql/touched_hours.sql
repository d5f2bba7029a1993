WITH touched AS (
    SELECT fecha_hora, id_estacion,
           if(min(loaded_at) < TIMESTAMPTZ '2025-01-05 13:00:00+00', 'updated', 'inserted') AS action
    FROM ${dated_readings}
    GROUP BY fecha_hora, id_estacion
    HAVING max(loaded_at) >= TIMESTAMPTZ '2025-01-05 13:00:00+00'
)
SELECT * FROM ${hourly_mart} JOIN touched USING (fecha_hora, id_estacion)
