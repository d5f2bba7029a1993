WITH observed AS (
    SELECT id_estacion, pollutant, fecha_hora, mean, lead(mean) OVER series AS next_mean,
           date_diff('hour', fecha_hora, lead(fecha_hora) OVER series) AS span
    FROM ${hourly_means} UNPIVOT (mean FOR pollutant IN (no2, pm25))
    WINDOW series AS (PARTITION BY id_estacion, pollutant ORDER BY fecha_hora)
)
SELECT id_estacion, pollutant, fecha_hora, mean AS concentration, false AS filled FROM observed
UNION ALL
SELECT id_estacion, pollutant, fecha_hora + to_hours(step), (mean * (span - step) + next_mean * step) / span, true
FROM observed JOIN range(1, 4) AS steps (step) ON step < span
WHERE span <= 4
