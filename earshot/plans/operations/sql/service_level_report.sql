-- uses: distinct_requests
WITH outcomes (slo_name, goal, period, moment, is_good) AS (
    SELECT 'api_availability', 0.999, 30, requested_at, response_code < 500 FROM distinct_requests
    UNION ALL
    SELECT 'api_latency', 0.95, 30, requested_at, latency_seconds < 0.5 FROM distinct_requests
    UNION ALL
    SELECT 'ml_inference_latency', 0.95, 7, logged_at, inference_time_ms < 100 FROM inference_log
), daily AS (
    SELECT
        slo_name, goal::DOUBLE AS goal, period, (moment AT TIME ZONE 'UTC')::DATE AS report_date,
        count(*) AS total, count(*) FILTER (is_good) AS good
    FROM outcomes
    WHERE is_good IS NOT NULL
    GROUP BY ALL
)
SELECT
    d.slo_name, d.report_date,
    sum(past.total)::BIGINT AS total_count,
    sum(past.good)::BIGINT AS good_count,
    good_count / total_count AS attainment,
    d.goal,
    attainment >= d.goal AS is_met
FROM daily d
JOIN daily past
  ON past.slo_name = d.slo_name AND d.report_date - past.report_date BETWEEN 0 AND d.period - 1
GROUP BY d.slo_name, d.report_date, d.goal
