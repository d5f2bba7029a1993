WITH stored AS ${first_run_readings},
incoming AS (
    FROM ${dated_readings} WHERE coalesce(fecha_hora >= (SELECT max(fecha_hora) FROM stored) - INTERVAL 24 HOURS, true)
),
source AS (FROM incoming UNION ALL FROM stored ANTI JOIN incoming USING (fecha_hora, id_estacion))
SELECT * FROM ${hourly_rows}
