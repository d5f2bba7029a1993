WITH RECURSIVE uses AS (
    SELECT objectid AS station, nullif(trim(fiwareid, ' '), '') AS device, count(*) AS n
    FROM bronze_readings GROUP BY ALL
), reached (id_estacion, station) AS (
    SELECT station, station FROM uses
    UNION
    SELECT id_estacion, other.station FROM reached JOIN uses USING (station) JOIN uses AS other USING (device)
)
SELECT id_estacion, min(station) AS group_id, count(DISTINCT station) AS group_size,
       count(DISTINCT device) AS group_devices, sum(n)::BIGINT AS group_rows
FROM reached JOIN uses USING (station)
GROUP BY ALL
