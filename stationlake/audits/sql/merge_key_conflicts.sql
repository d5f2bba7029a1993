WITH readings AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id, loaded_at < TIMESTAMPTZ '2025-01-05 13:00:00+00' AS stored,
           max(fecha_carg) FILTER (loaded_at < TIMESTAMPTZ '2025-01-05 13:00:00+00') OVER () AS mark
    FROM ${dated_readings}
), contributions AS (
    SELECT 'detail' AS mart, fecha_carg AS period_start, row_id AS part, fecha_carg > mark AS taken, * FROM readings
    UNION ALL SELECT 'hourly', fecha_hora, 0, fecha_hora > mark, * FROM readings
    UNION ALL SELECT 'daily', fecha::TIMESTAMPTZ, 0, fecha >= mark::DATE - 1, * FROM readings
    UNION ALL SELECT 'weekly', inicio_semana::TIMESTAMPTZ, year(fecha), fecha >= DATE '2025-01-07' - 7, * FROM readings
)
SELECT mart, period_start, id_estacion,
       count(DISTINCT (part, nombre)) FILTER (taken OR mark IS NULL) AS incoming_rows,
       count(DISTINCT (part, nombre)) FILTER (stored) AS stored_rows, bool_or(stored) AS blocks_merge
FROM contributions
GROUP BY ALL
HAVING incoming_rows > 1
