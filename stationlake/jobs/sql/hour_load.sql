SELECT * EXCLUDE (landed_at, after_error, file_path, line_no, position)
FROM ${good_records}
WHERE file_path GLOB '*/2025/01/08/10/*.json' AND NOT after_error
