WITH lines AS (
    SELECT *, (SELECT count(*) FROM job_runs
               WHERE job = 'bronze_load' AND status = 'ok' AND landed_at <= started_at
                 AND file_path GLOB strftime(started_at, '*/%Y/%m/%d/%H/*.json')) AS times_read
    FROM (SELECT file_path, line_no, landed_at FROM raw_lines)
)
SELECT split_part(file_path, '/', 2) AS city, lines.landed_at::DATE AS fecha, count(objectid) AS records,
       count(objectid) FILTER (times_read > 0 AND NOT after_error) AS loaded,
       count(objectid) FILTER (times_read = 0) AS lost_unread,
       count(objectid) FILTER (times_read > 0 AND after_error) AS lost_after_error,
       coalesce(sum(times_read - 1) FILTER (times_read > 1 AND NOT after_error), 0)::BIGINT AS extra_copies
FROM lines LEFT JOIN ${good_records} USING (file_path, line_no)
GROUP BY ALL
