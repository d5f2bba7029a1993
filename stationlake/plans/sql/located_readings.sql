-- Rows of the table "source" with the JSON type and the number of each coordinate.
SELECT * EXCLUDE (point), json_type(point, '$.lat') AS lat_type, json_type(point, '$.lon') AS lon_type,
       try_cast(regexp_extract(point->>'lat', '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') AS DOUBLE) AS lat,
       try_cast(regexp_extract(point->>'lon', '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') AS DOUBLE) AS lon
FROM (SELECT *, if(json_valid(geo_point_2d), geo_point_2d, NULL) AS point FROM source)
