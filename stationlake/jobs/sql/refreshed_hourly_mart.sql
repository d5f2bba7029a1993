WITH stored AS ${first_run_readings},
source AS (
    FROM stored
    UNION ALL
    FROM ${dated_readings} WHERE coalesce(fecha_hora > (SELECT max(fecha_hora) FROM stored), true)
)
SELECT * FROM ${hourly_rows}
