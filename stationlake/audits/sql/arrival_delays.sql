WITH delays AS (
    SELECT id_estacion, floor((epoch_us(min(loaded_at)) - epoch_us(fecha_carg)) / 1000000)::BIGINT AS delay
    FROM ${dated_readings} GROUP BY id_estacion, fecha_carg
), sorted AS (
    SELECT id_estacion, count(*) AS n, list(delay ORDER BY delay) AS delays FROM delays GROUP BY ALL
)
SELECT id_estacion, n AS readings, delays[1] AS min_seconds, delays[(n * 50 + 99) // 100] AS p50_seconds,
       delays[(n * 95 + 99) // 100] AS p95_seconds, delays[(n * 99 + 99) // 100] AS p99_seconds,
       delays[n] AS max_seconds,
       len([d FOR d IN delays IF d > 3600]) AS over_1h, len([d FOR d IN delays IF d > 86400]) AS over_24h
FROM sorted
