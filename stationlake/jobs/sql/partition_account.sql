SELECT mart, partition_date, count(*) AS row_count, count(DISTINCT id_estacion) AS stations,
       sum(measurements)::BIGINT AS measurements, max(pm25) AS max_pm25
FROM ${refreshed_marts}
GROUP BY ALL
