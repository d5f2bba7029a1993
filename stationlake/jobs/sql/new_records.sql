SELECT * EXCLUDE (landed_at, after_error)
FROM ${good_records} ANTI JOIN bronze_readings USING (objectid, fecha_carg)
WHERE fecha_carg IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY objectid, fecha_carg ORDER BY landed_at, file_path, line_no, position) = 1
