WITH readings AS ${dated_readings},
runs AS (SELECT DISTINCT started_at FROM job_runs WHERE job = 'mart_build' AND status = 'ok'),
loads AS (
    SELECT loaded_at, max(fecha_carg) AS newest,
           (SELECT min(started_at) FROM runs WHERE started_at >= loaded_at) AS first_seen_by
    FROM readings GROUP BY loaded_at
), marks AS (
    SELECT loaded_at, first_seen_by,
           (SELECT max(newest) FROM loads AS earlier WHERE earlier.first_seen_by < loads.first_seen_by) AS mark
    FROM loads
)
SELECT fecha, count(*) AS row_count, count(*) FILTER (first_seen_by IS NULL) AS pending,
       count(*) FILTER (fecha_carg <= mark) AS lost_detail,
       count(*) FILTER (fecha_hora <= date_trunc('hour', mark)) AS lost_hourly,
       count(*) FILTER (fecha < mark::DATE - 1) AS lost_daily
FROM readings JOIN marks USING (loaded_at)
GROUP BY ALL
