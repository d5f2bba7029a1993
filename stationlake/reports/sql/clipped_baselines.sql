WITH RECURSIVE passes (id_estacion, pollutant, pass, amounts) AS (
    SELECT id_estacion, pollutant, 0, list(amount)
    FROM ${dated_readings} UNPIVOT (amount FOR pollutant IN (no2, pm10, pm25))
    GROUP BY id_estacion, pollutant
    UNION ALL
    SELECT id_estacion, pollutant, pass + 1, [x FOR x IN amounts IF abs(x - mean) <= 3 * spread + 1e-9] AS remaining
    FROM (SELECT *, list_avg(amounts) AS mean, list_stddev_pop(amounts) AS spread FROM passes)
    WHERE len(remaining) < len(amounts)
)
SELECT id_estacion, pollutant, max(len(amounts)) AS value_count, min(len(amounts)) AS kept, max(pass) AS rounds,
       arg_max(list_avg(amounts), pass) AS baseline, arg_max(list_stddev_pop(amounts), pass) AS deviation,
       min(list_max(amounts)) AS max_kept
FROM passes
GROUP BY ALL
