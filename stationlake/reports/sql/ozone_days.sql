WITH grouped AS (
    SELECT * REPLACE ('' AS nombre), fecha_hora AS period FROM ${reportable_readings}
), windows AS (
    SELECT id_estacion, period + to_hours(later) AS last_hour, sum(round(mean_o3 * 100)) / (count(*) * 100) AS mean
    FROM (SELECT *, unnest(range(8)) AS later FROM ${period_figures} WHERE mean_o3 IS NOT NULL)
    GROUP BY id_estacion, last_hour HAVING count(*) >= 6
)
SELECT id_estacion, last_hour::DATE AS fecha, count(*) AS running_means, max(mean) AS max_8h_mean,
       running_means >= 18 AS complete, max_8h_mean > 120 AS above_target
FROM windows
GROUP BY id_estacion, fecha
