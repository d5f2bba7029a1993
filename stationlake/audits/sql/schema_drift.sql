WITH table_columns AS (
    SELECT list(column_name) AS known FROM (DESCRIBE bronze_readings) WHERE column_name <> 'loaded_at'
), fields AS (
    SELECT file_path, landed_at, record, known, unnest(list_distinct(known || json_keys(record))) AS field
    FROM ${raw_records}, table_columns
    WHERE json_type(record) = 'OBJECT'
), typed AS (
    SELECT *, json_type(record, '$."' || field || '"') AS type FROM fields
)
SELECT field,
       CASE WHEN type IS NULL THEN 'absent' WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('NULL', 'BOOLEAN', 'OBJECT', 'ARRAY') THEN lower(type) ELSE 'number' END AS json_type,
       list_contains(known, field) AS declared, count(*) AS records, count(DISTINCT file_path) AS files,
       min(landed_at) AS first_seen, max(landed_at) AS last_seen
FROM typed
GROUP BY ALL
