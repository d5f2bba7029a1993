WITH tallies AS (
    SELECT mart, partition_date - dayofweek(partition_date)::INT AS inicio_semana, id_estacion, measurements
    FROM ${refreshed_marts}
    UNION ALL
    SELECT 'bronze', inicio_semana, id_estacion, 1 FROM ${dated_readings}
)
SELECT inicio_semana, id_estacion,
       sum(if(mart = 'bronze', measurements, 0))::BIGINT AS bronze_rows,
       sum(if(mart = 'detail', measurements, 0))::BIGINT AS detail_rows,
       sum(if(mart = 'hourly', measurements, 0))::BIGINT AS hourly_rows,
       sum(if(mart = 'daily', measurements, 0))::BIGINT AS daily_rows,
       sum(if(mart = 'weekly', measurements, 0))::BIGINT AS weekly_rows
FROM tallies
GROUP BY ALL
HAVING detail_rows <> bronze_rows OR hourly_rows <> bronze_rows
    OR daily_rows <> bronze_rows OR weekly_rows <> bronze_rows
