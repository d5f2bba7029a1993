WITH stored AS ${first_run_readings},
source AS (
    FROM stored
    UNION ALL
    FROM ${dated_readings} WHERE coalesce(fecha_carg > (SELECT max(fecha_carg) FROM stored), true)
)
SELECT * EXCLUDE (loaded_at) FROM ${detail_rows}
