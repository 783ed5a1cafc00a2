WITH baselines AS (
    SELECT
        query_hash,
        count(*) AS baseline_runs,
        avg(execution_time) AS baseline_mean,
        coalesce(stddev_samp(execution_time), 0) AS baseline_stddev,
        baseline_mean + 2 * baseline_stddev AS threshold
    FROM query_log
    WHERE logged_at < TIMESTAMPTZ '2025-06-24 00:00:00+00'
    GROUP BY query_hash
)
SELECT
    job_id, query_hash, logged_at, execution_time, baseline_runs, baseline_mean, baseline_stddev,
    threshold
FROM query_log
JOIN baselines USING (query_hash)
WHERE logged_at >= TIMESTAMPTZ '2025-06-24 00:00:00+00' AND execution_time > threshold + 1e-9
