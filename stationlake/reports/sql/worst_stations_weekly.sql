WITH grouped AS (
    SELECT * REPLACE ('' AS nombre), inicio_semana AS period FROM ${plausible_readings} WHERE pm25 IS NOT NULL
), ranked AS (
    SELECT period AS inicio_semana,
           (row_number() OVER (PARTITION BY period ORDER BY mean_pm25 DESC, id_estacion))::INT AS rank,
           id_estacion, days, mean_pm25
    FROM ${period_figures}
    WHERE days >= 4
)
SELECT ranked.*, earlier.mean_pm25 AS previous_mean, earlier.rank AS previous_rank
FROM ranked
LEFT JOIN ranked AS earlier
  ON earlier.id_estacion = ranked.id_estacion AND earlier.inicio_semana = ranked.inicio_semana - 7
WHERE ranked.rank <= 10
