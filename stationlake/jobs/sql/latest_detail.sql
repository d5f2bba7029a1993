WITH source AS (
    FROM ${dated_readings}
    QUALIFY row_number() OVER (
        PARTITION BY fecha_carg, id_estacion
        ORDER BY loaded_at DESC, no2 DESC, pm10 DESC, pm25 DESC, so2 DESC, o3 DESC, co DESC,
                 nombre DESC, calidad_am DESC) = 1
)
SELECT * FROM ${detail_rows}
