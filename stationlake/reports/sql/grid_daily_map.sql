WITH stations AS (
    SELECT fecha, floor(lat::VARCHAR::DECIMAL(28, 20) * 10)::INT AS cell_lat,
           floor(lon::VARCHAR::DECIMAL(28, 20) * 10)::INT AS cell_lon, id_estacion, avg(no2) AS no2, avg(pm25) AS pm25
    FROM ${positioned_readings}
    GROUP BY ALL
)
SELECT fecha, cell_lat, cell_lon, count(*) AS stations, avg(no2) AS mean_no2, avg(pm25) AS mean_pm25,
       max(pm25) AS worst_pm25
FROM stations
GROUP BY ALL
