WITH stored AS ${dated_readings},
landed AS (
    SELECT file_path, 1 AS line_no, fetched_at AS landed_at, results::VARCHAR AS line
    FROM ${landing_outcomes} JOIN ${deliveries} USING (response_id)
    WHERE outcome = 'landed'
), all_lines AS (
    FROM landed UNION ALL BY NAME FROM raw_lines ANTI JOIN landed USING (file_path)
), appended AS (
    WITH raw_lines AS (FROM all_lines), bronze_readings AS (FROM ${good_records} WHERE NOT after_error)
    FROM ${dated_readings}
), source AS (
    FROM stored
    UNION ALL BY NAME
    FROM appended WHERE coalesce(fecha >= (SELECT max(fecha) - 1 FROM stored), true)
)
SELECT * FROM ${daily_rows}
