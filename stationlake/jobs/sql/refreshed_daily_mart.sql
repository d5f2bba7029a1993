WITH stored AS ${first_run_readings},
incoming AS (FROM ${dated_readings} WHERE coalesce(fecha >= (SELECT max(fecha) - 1 FROM stored), true)),
source AS (FROM incoming UNION ALL FROM stored ANTI JOIN incoming USING (fecha, id_estacion))
SELECT * FROM ${daily_rows}
