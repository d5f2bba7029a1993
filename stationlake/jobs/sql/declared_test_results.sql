WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, COLUMNS(*)::VARCHAR FROM bronze_readings
), cells AS (
    FROM texts UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (row_id))))
), table_columns AS (
    SELECT list(column_name) AS known,
           list(column_name) FILTER (column_type = 'VARCHAR') AS textual,
           list(column_name) FILTER (column_type IN ('BIGINT', 'DOUBLE')) AS numerical
    FROM (DESCRIBE bronze_readings)
), valid AS (
    SELECT declared_tests.* FROM declared_tests, table_columns
    WHERE len(column_names) > 0 AND list_count(column_names) = len(column_names) AND list_has_all(known, column_names)
      AND (kind = 'unique_combination' OR len(column_names) = 1 AND (
          kind = 'not_null'
          OR kind = 'accepted_values' AND list_has_all(textual, column_names)
          OR kind = 'accepted_range' AND list_has_all(numerical, column_names)))
), tested AS (
    SELECT *, try_cast(cell AS DOUBLE) AS number
    FROM (SELECT *, unnest(column_names) AS name FROM valid) JOIN cells USING (name)
), offences AS (
    SELECT test_id FROM tested WHERE kind = 'not_null' AND cell IS NULL
    UNION ALL
    SELECT test_id FROM tested
    WHERE kind = 'accepted_range' AND (isnan(number) OR number < min_value OR number > max_value)
    UNION ALL
    SELECT test_id FROM tested
    WHERE kind = 'accepted_values' AND cell IS NOT NULL AND list_contains(accepted, cell) IS NOT TRUE
    GROUP BY test_id, cell
    UNION ALL
    SELECT test_id
    FROM (SELECT test_id, list(cell ORDER BY name) AS combination
          FROM tested WHERE kind = 'unique_combination' GROUP BY test_id, row_id)
    GROUP BY test_id, combination HAVING count(*) > 1
), counted AS (
    SELECT valid.test_id, count(offences.test_id) AS failures
    FROM valid LEFT JOIN offences ON valid.test_id = offences.test_id GROUP BY ALL
)
SELECT test_id, failures,
       CASE WHEN failures IS NULL THEN 'invalid' WHEN failures = 0 THEN 'pass'
            WHEN severity = 'warn' THEN 'warn' ELSE 'error' END AS status
FROM declared_tests LEFT JOIN counted USING (test_id)
