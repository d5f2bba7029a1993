WITH files AS (
    SELECT file_path, min(landed_at) AS landed_at, count(*) AS line_count,
           try_strptime(regexp_extract(file_path, '/(\d{4}/\d\d/\d\d/\d\d)/[^/]*\.json$', 1),
                        '%Y/%m/%d/%H')::TIMESTAMPTZ AS folder_hour
    FROM raw_lines GROUP BY file_path
), loads AS (
    SELECT *, date_trunc('hour', started_at) AS run_hour FROM job_runs WHERE job = 'bronze_load'
), counted AS (
    SELECT *, (SELECT count(*) FROM loads
               WHERE status = 'ok' AND run_hour = folder_hour AND started_at >= landed_at) AS times_read
    FROM files
)
SELECT file_path, folder_hour, landed_at, line_count, times_read,
       CASE WHEN times_read > 1 THEN 'read_again'
            WHEN folder_hour IS NULL THEN 'bad_path'
            WHEN folder_hour IN (SELECT run_hour FROM loads WHERE status = 'ok') THEN 'landed_after_run'
            WHEN folder_hour IN (SELECT run_hour FROM loads) THEN 'run_failed'
            ELSE 'no_run' END AS cause
FROM counted
WHERE times_read <> 1
