WITH source AS (FROM ${dated_readings} WHERE loaded_at < fecha_hora + INTERVAL 4 HOURS)
SELECT * FROM ${hourly_rows}
