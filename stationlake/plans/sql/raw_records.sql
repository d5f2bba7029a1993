-- Every element of every valid raw line, with its converted station number or the reason for its rejection.
WITH lists AS (
    SELECT file_path, line_no, landed_at, if(json_type(line) = 'ARRAY', line->'$[*]', [line::JSON]) AS elements
    FROM (SELECT * REPLACE (if(json_valid(line), line, '[]') AS line) FROM raw_lines)
), elements AS (
    SELECT * EXCLUDE (elements), unnest(elements) AS record, unnest(range(len(elements)))::INT AS position FROM lists
), typed AS (
    SELECT *, json_type(record, '$.objectid') AS id_type, trim(record->>'objectid') AS id_text,
           CASE WHEN id_type = 'BOOLEAN' THEN (id_text = 'true')::HUGEINT
                WHEN regexp_full_match(id_text, '[+-]?\d+') THEN try_cast(id_text AS HUGEINT)
                WHEN id_type = 'DOUBLE' THEN try_cast(trunc(try_cast(id_text AS DOUBLE)) AS HUGEINT) END AS id
    FROM elements
)
SELECT file_path, line_no, position, landed_at, record, try_cast(id AS BIGINT) AS objectid,
       CASE WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN id_type IS NULL THEN 'missing_objectid'
            WHEN id IS NULL THEN 'bad_objectid'
            WHEN try_cast(id AS BIGINT) IS NULL THEN 'objectid_overflow' END AS reason
FROM typed
