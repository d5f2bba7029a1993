WITH lines AS (
    SELECT file_path, count(*) FILTER (NOT json_valid(line)) AS bad_lines FROM raw_lines GROUP BY ALL
), rejects AS (
    SELECT file_path, count(reason) AS rejected FROM ${raw_records} GROUP BY ALL
)
SELECT file_path, count(objectid) AS loaded, bad_lines, coalesce(rejected, 0) AS bad_records,
       count(DISTINCT objectid) AS stations, max(fecha_carg) AS newest_reading
FROM lines LEFT JOIN rejects USING (file_path) LEFT JOIN ${good_records} USING (file_path)
GROUP BY ALL
