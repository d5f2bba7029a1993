WITH means AS (
    SELECT id_estacion, fecha, sum(exact_pm25) / (count(pm25) * 1e9) AS pm25, sum(exact_no2) / (count(no2) * 1e9) AS no2
    FROM ${plausible_readings}
    GROUP BY id_estacion, fecha
), banded AS (
    SELECT id_estacion, fecha, 'pm25' AS pollutant, pm25 AS mean, ${pm25_band} AS band FROM means
    UNION ALL
    SELECT id_estacion, fecha, 'no2', no2, ${no2_band} FROM means
)
SELECT id_estacion, date_trunc('month', fecha)::DATE AS mes, pollutant, band, count(*) AS days,
       count(*) / sum(count(*)) OVER (PARTITION BY id_estacion, mes, pollutant) AS share, max(mean) AS worst_mean
FROM banded
WHERE mean IS NOT NULL
GROUP BY id_estacion, mes, pollutant, band
