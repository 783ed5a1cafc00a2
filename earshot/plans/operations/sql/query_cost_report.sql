SELECT
    count(*) AS total_queries,
    sum(execution_time) AS total_execution_time,
    avg(execution_time) AS avg_execution_time,
    sum(bytes_processed)::BIGINT AS total_bytes_processed,
    avg(bytes_processed) AS avg_bytes_processed,
    avg(cache_hit::INT) AS cache_hit_rate,
    5 * sum(bytes_processed) / 2 ^ 40 AS estimated_cost_usd,
    list(job_id ORDER BY execution_time DESC, job_id)[:5] AS slowest_jobs,
    list(job_id ORDER BY bytes_processed DESC, job_id)[:5] AS most_expensive_jobs
FROM query_log
HAVING count(*) > 0
