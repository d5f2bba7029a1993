-- Each response with its results and their number: 0 if it was empty and null if it failed.
SELECT response_id, city, fetched_at, body->'results' AS results,
       CASE WHEN http_status NOT BETWEEN 400 AND 599 AND json_type(body) = 'OBJECT' THEN
           CASE coalesce(json_type(body, '$.results'), 'NULL')
               WHEN 'NULL' THEN 0
               WHEN 'ARRAY' THEN json_array_length(body, '$.results')
               WHEN 'OBJECT' THEN least(len(json_keys(body, '$.results')), 1) END
       END::BIGINT AS record_count
FROM (SELECT * REPLACE (if(json_valid(body), body, 'null') AS body) FROM api_responses)
