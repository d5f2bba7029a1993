-- The good raw records in the bronze columns. The hourly loader does not reach those that are after_error.
WITH judged AS (
    SELECT *, count(*) FILTER (reason IN ('not_object', 'bad_objectid'))
                  OVER (PARTITION BY file_path, line_no ORDER BY position) > 0 AS after_error
    FROM ${raw_records}
), numbers AS (
    SELECT *, [try_cast(regexp_extract(text, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') AS DOUBLE)
               FOR text IN (record->>['so2', 'no2', 'o3', 'co', 'pm10', 'pm25'])] AS measures
    FROM judged
    WHERE reason IS NULL
)
SELECT landed_at, after_error, file_path, line_no, position, objectid,
       record->>'fiwareid' AS fiwareid, record->>'nombre' AS nombre, record->>'direccion' AS direccion,
       record->>'tipozona' AS tipozona, record->>'tipoemisio' AS tipoemisio, record->>'calidad_am' AS calidad_am,
       try_cast(regexp_extract(record->>'fecha_carg', '^\d{4}-\d\d-\d\d[T ]\d\d:\d\d.*') AS TIMESTAMPTZ) AS fecha_carg,
       record->>'parametros' AS parametros, record->>'mediciones' AS mediciones,
       measures[1] AS so2, measures[2] AS no2, measures[3] AS o3,
       measures[4] AS co, measures[5] AS pm10, measures[6] AS pm25,
       nullif((record->'geo_shape')::VARCHAR, 'null') AS geo_shape,
       nullif((record->'geo_point_2d')::VARCHAR, 'null') AS geo_point_2d
FROM numbers
