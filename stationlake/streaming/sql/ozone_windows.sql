SELECT id_estacion, fecha_hora - to_hours(back) AS window_start, fecha_hora + to_hours(8 - back) AS window_end,
       count(*) AS row_count, avg(o3) AS mean_o3, max(o3) AS max_o3
FROM (SELECT *, unnest(range(8)) AS back FROM ${plausible_readings})
WHERE o3 IS NOT NULL AND loaded_at <= fecha_carg + INTERVAL 24 HOURS
GROUP BY ALL
