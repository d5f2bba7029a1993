WITH placed AS (
    SELECT *, if(record_count > 0, format('raw/{0}/{1}/{0}_{2}.json', city, strftime(fetched_at, '%Y/%m/%d/%H'),
                                          strftime(fetched_at, '%Y%m%d_%H%M%S')), NULL) AS file_path
    FROM ${deliveries}
)
SELECT response_id,
       CASE WHEN record_count IS NULL THEN 'failed'
            WHEN record_count = 0 THEN 'empty'
            WHEN row_number() OVER (PARTITION BY file_path ORDER BY fetched_at DESC, response_id DESC) = 1 THEN 'landed'
            ELSE 'overwritten' END AS outcome,
       file_path, nullif(record_count, 0) AS record_count
FROM placed
