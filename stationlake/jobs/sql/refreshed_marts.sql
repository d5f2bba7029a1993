-- The rows of all four marts after the second run, in common columns.
SELECT 'detail' AS mart, fecha AS partition_date, id_estacion, 1 AS measurements, particulas_finas AS pm25
FROM ${refreshed_detail_mart}
UNION ALL
SELECT 'hourly', fecha_hora::DATE, id_estacion, total_mediciones_hora, promedio_pm25 FROM ${refreshed_hourly_mart}
UNION ALL
SELECT 'daily', fecha_medicion, id_estacion, total_mediciones_dia, promedio_diario_pm25 FROM ${refreshed_daily_mart}
UNION ALL
SELECT 'weekly', inicio_semana, id_estacion, total_mediciones_semana, promedio_semanal_pm25
FROM ${refreshed_weekly_mart}
