WITH readings AS ${dated_readings},
runs AS (
    SELECT started_at, if(started_at = min(started_at) OVER (), DATE '-infinity', started_at::DATE - 7) AS first_date
    FROM job_runs
    WHERE job = 'mart_build' AND status = 'ok' AND started_at >= (SELECT min(loaded_at) FROM readings)
), last_reads AS (
    SELECT loaded_at, fecha, max({'start': started_at, 'first_date': first_date}) AS reader
    FROM (SELECT DISTINCT loaded_at, fecha FROM readings) JOIN runs ON loaded_at <= started_at AND fecha >= first_date
    GROUP BY ALL
), judged AS (
    SELECT *, max(reader) OVER (PARTITION BY inicio_semana, id_estacion) AS writer,
           loaded_at <= writer['start'] AND fecha >= writer['first_date'] AS stored
    FROM readings LEFT JOIN last_reads USING (loaded_at, fecha)
)
SELECT inicio_semana, id_estacion, count(*) AS true_rows, count(DISTINCT fecha) AS true_days, avg(pm25) AS true_pm25,
       count(*) FILTER (stored) AS stored_rows, count(DISTINCT fecha) FILTER (stored) AS stored_days,
       avg(pm25) FILTER (stored) AS stored_pm25
FROM judged
GROUP BY ALL
