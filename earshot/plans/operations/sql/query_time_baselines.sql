SELECT
    query_hash,
    count(*) AS run_count,
    avg(execution_time) AS avg_time,
    min(execution_time) AS min_time,
    max(execution_time) AS max_time,
    coalesce(stddev_samp(execution_time), 0) AS stddev_time,
    list(execution_time ORDER BY execution_time)[95 * count(*) // 100 + 1] AS p95_time,
    sum(bytes_processed)::BIGINT AS total_bytes
FROM query_log
GROUP BY query_hash
