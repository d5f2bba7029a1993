SELECT city, fetched_at::DATE AS fecha, count(*) AS responses,
       count(*) FILTER (record_count IS NULL) AS failed,
       count(*) FILTER (record_count = 0) AS empty,
       count(*) FILTER (record_count > 0) AS useful,
       coalesce(sum(record_count), 0)::BIGINT AS records,
       48 - count(DISTINCT time_bucket(INTERVAL 30 MINUTES, fetched_at)) FILTER (record_count > 0) AS slots_missed
FROM ${deliveries}
GROUP BY ALL
