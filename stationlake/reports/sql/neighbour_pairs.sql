-- All ordered pairs of stations within five kilometres, by the haversine formula.
WITH positions AS (
    SELECT id_estacion, radians(lat) AS north, radians(lon) AS east
    FROM ${positioned_readings}
    QUALIFY row_number() OVER (PARTITION BY id_estacion ORDER BY fecha_carg DESC, lat DESC, lon DESC) = 1
)
SELECT a.id_estacion, b.id_estacion AS neighbour
FROM positions AS a JOIN positions AS b ON a.id_estacion <> b.id_estacion
WHERE sin((a.north - b.north) / 2) ** 2 + cos(a.north) * cos(b.north) * sin((a.east - b.east) / 2) ** 2
      <= sin(5 / 6371 / 2) ** 2
