WITH instants AS (
    SELECT id_estacion, pollutant, fecha_carg, max(amount) AS stuck_value
    FROM ${dated_readings} UNPIVOT (amount FOR pollutant IN (no2, pm10, pm25, o3))
    GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY id_estacion, pollutant ORDER BY fecha_carg)
              - row_number() OVER (PARTITION BY id_estacion, pollutant, stuck_value ORDER BY fecha_carg) AS run
    FROM instants
)
SELECT id_estacion, pollutant, min(fecha_carg) AS run_start, max(fecha_carg) AS run_end, count(*) AS instants,
       stuck_value
FROM runs
GROUP BY id_estacion, pollutant, stuck_value, run
HAVING count(*) >= 6 AND run_end >= run_start + INTERVAL 6 HOURS
