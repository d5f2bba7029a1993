SELECT file_path, line_no, position, reason,
       count(objectid) OVER (PARTITION BY file_path, line_no ORDER BY position DESC) AS good_after,
       coalesce(record::VARCHAR, 'null') AS raw_text
FROM ${raw_records}
QUALIFY reason IS NOT NULL
UNION ALL
SELECT file_path, line_no, -1, 'bad_json', 0, line FROM raw_lines WHERE NOT json_valid(line)
