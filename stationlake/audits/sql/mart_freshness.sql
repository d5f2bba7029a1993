WITH waits AS (
    SELECT loaded_at,
           (SELECT floor((epoch_us(min(finished_at)) - epoch_us(loaded_at)) / 1e6)::BIGINT FROM job_runs
            WHERE job = 'mart_build' AND status = 'ok' AND started_at >= loaded_at) AS wait
    FROM bronze_readings
)
SELECT loaded_at::DATE AS fecha, count(DISTINCT loaded_at) AS loads, count(*) AS row_count,
       count(*) FILTER (wait IS NULL) AS pending, count(*) FILTER (wait > 3600) AS overdue,
       avg(wait) AS mean_wait_seconds, max(wait) AS max_wait_seconds
FROM waits
GROUP BY ALL
