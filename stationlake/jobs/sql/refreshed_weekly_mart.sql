WITH stored AS ${first_run_readings},
incoming AS (FROM ${dated_readings} WHERE fecha >= DATE '2025-01-07' - 7 OR NOT EXISTS (FROM stored)),
source AS (FROM incoming UNION ALL FROM stored ANTI JOIN incoming USING (inicio_semana, id_estacion))
SELECT * FROM ${weekly_rows}
