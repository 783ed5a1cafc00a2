SELECT
    model_name,
    count(*) AS total_predictions,
    avg(inference_time_ms) AS avg_inference_time_ms,
    quantile_cont(inference_time_ms, 0.95) AS p95_inference_time_ms,
    max(inference_time_ms) AS max_inference_time_ms,
    avg(throughput_rps) AS avg_throughput_rps,
    max(throughput_rps) AS max_throughput_rps,
    avg(memory_usage_mb) AS avg_memory_usage_mb,
    avg(is_cached::INT) AS cache_hit_rate
FROM inference_log
GROUP BY model_name
