WITH runs AS (
    SELECT run_id, started_at, strftime(started_at, '*/%Y/%m/%d/%H/*.json') AS pattern
    FROM job_runs WHERE job = 'bronze_load' AND status = 'ok'
), seen AS (
    SELECT run_id, file_path, line_no FROM runs JOIN raw_lines ON file_path GLOB pattern AND landed_at <= started_at
)
SELECT run_id, date_trunc('hour', started_at) AS folder_hour, count(DISTINCT file_path) AS files_read,
       count(DISTINCT file_path || ':' || line_no) AS lines_read,
       count(objectid) AS rows_appended, count(DISTINCT objectid) AS stations
FROM runs
LEFT JOIN seen USING (run_id)
LEFT JOIN (FROM ${good_records} WHERE NOT after_error) USING (file_path, line_no)
GROUP BY ALL
