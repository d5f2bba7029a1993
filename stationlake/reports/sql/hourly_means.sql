-- The mean of each main pollutant's plausible values, for every station and hour that has a row.
SELECT id_estacion, fecha_hora,
       sum(COLUMNS('exact_(no2|o3|pm10|pm25)')) / (count(COLUMNS('exact_(no2|o3|pm10|pm25)')) * 1e9) AS "\1"
FROM ${plausible_readings}
GROUP BY id_estacion, fecha_hora
