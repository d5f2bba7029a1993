WITH instants AS (
    SELECT id_estacion, fecha_carg, nombre, direccion, tipozona, tipoemisio
    FROM ${dated_readings}
    QUALIFY row_number() OVER (
        PARTITION BY id_estacion, fecha_carg
        ORDER BY loaded_at DESC, nombre DESC, direccion DESC, tipozona DESC, tipoemisio DESC) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY id_estacion ORDER BY fecha_carg)
              - row_number() OVER (PARTITION BY id_estacion, nombre, direccion, tipozona, tipoemisio
                                   ORDER BY fecha_carg) AS run
    FROM instants
), versions AS (
    SELECT * EXCLUDE (fecha_carg), min(fecha_carg) AS valid_from, count(*) AS instants FROM runs GROUP BY ALL
)
SELECT id_estacion, (row_number() OVER station)::INT AS version, nombre, direccion, tipozona, tipoemisio,
       valid_from, lead(valid_from) OVER station AS valid_to, instants
FROM versions
WINDOW station AS (PARTITION BY id_estacion ORDER BY valid_from)
