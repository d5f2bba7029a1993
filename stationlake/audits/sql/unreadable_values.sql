WITH fields AS (
    SELECT landed_at::DATE AS fecha, record,
           unnest(['fecha_carg', 'so2', 'no2', 'o3', 'co', 'pm10', 'pm25']) AS field,
           unnest([epoch(fecha_carg), so2, no2, o3, co, pm10, pm25]) AS stored
    FROM ${good_records}
    JOIN (SELECT file_path, line_no, position, record FROM ${raw_records}) USING (file_path, line_no, position)
)
SELECT fecha, field, count(*) AS sent, count(*) - count(stored) AS lost, avg((stored IS NULL)::INT) AS lost_share
FROM fields
WHERE (record->>field) IS NOT NULL
GROUP BY ALL
