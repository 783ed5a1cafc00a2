"""API and model serving health metrics, computed from request and inference logs."""

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earshot.functions.measures import avg_min_max
from earshot.functions.numeric import first_match, fill_null
from earshot.functions.utc import utc_date
from earshot.operators.joins import null_safe_join
from earshot.operators.ordered import exact_percentile
from earshot.operators.reshape import union_by_name
from earshot.operators.sliding import replay_rate_limit
from earshot.session import materialize
from earshot.sources.raw import Source, read_table
from earshot.sources.tables import TableSpec
from earshot.sources.warehouse import Warehouse

AVAILABILITY_ALERTS = TableSpec("gold", "availability_alerts")

MIN_AVAILABLE_PERCENT = 99
AVAILABILITY_SECONDS = 300

SERVER_ERROR = 500
SLOW_SECONDS = 1.0
RELIABLE_SUCCESS_RATE = 0.95


class ServiceLevelObjective(NamedTuple):
    """Target fraction (``goal``) of ``column`` values below ``limit`` over the last ``days``."""

    name: str
    column: str
    limit: float
    goal: float
    days: int


API_SLOS = (
    ServiceLevelObjective("api_availability", "response_code", SERVER_ERROR, 0.999, 30),
    ServiceLevelObjective("api_latency", "latency_seconds", 0.5, 0.95, 30),
)
MODEL_SLOS = (
    ServiceLevelObjective("ml_inference_latency", "inference_time_ms", 100, 0.95, 7),
)


def deduplicate_requests(request_log: DataFrame, *columns: str) -> DataFrame:
    """Select distinct ``request_id`` and ``columns``. Rows sharing an ID are assumed identical."""
    return request_log.select("request_id", *columns).distinct()


def rate_limit_replay(
    spark: SparkSession, source: Source, *, limit: int = 100, window_seconds: int = 3600
) -> DataFrame:
    """Simulate a sliding-window rate limit of ``limit`` accepted requests per client.

    Requests without a client IP are always accepted.
    """
    request_log = read_table(spark, source, "api_requests")
    requests = request_log.select(
        F.col("client_ip").alias("client"),
        F.unix_micros("requested_at").alias("micros"),
        F.col("request_id").alias("id"),
    )
    is_anonymous = F.col("client").isNull()
    replayed = replay_rate_limit(
        requests.filter(~is_anonymous), limit, timedelta(seconds=window_seconds)
    )
    anonymous = (
        requests.filter(is_anonymous)
        .distinct()
        .withColumn("accepted_in_window", F.lit(0))
    )
    return replayed.unionByName(anonymous).select(
        F.col("id").alias("request_id"),
        F.col("client").alias("client_ip"),
        F.timestamp_micros("micros").alias("requested_at"),
        "accepted_in_window",
        (is_anonymous | (F.col("accepted_in_window") < limit)).alias("is_accepted"),
    )


def _aggregate_daily_slo_outcomes(
    df: DataFrame, time_column: str, objectives: tuple[ServiceLevelObjective, ...]
) -> DataFrame:
    outcomes = ((F.col(slo.column) < slo.limit).alias(slo.name) for slo in objectives)
    return (
        df.select(utc_date(time_column).alias("report_date"), *outcomes)
        .unpivot("report_date", None, "slo_name", "is_good")
        .filter(F.col("is_good").isNotNull())
        .groupBy("slo_name", "report_date")
        .agg(F.count("*").alias("total"), F.count_if("is_good").alias("good"))
    )


def service_level_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report daily attainment of the availability and latency SLOs over their rolling windows."""
    request_log = read_table(spark, source, "api_requests")
    requests = deduplicate_requests(
        request_log, "requested_at", *(slo.column for slo in API_SLOS)
    )
    inferences = read_table(spark, source, "inference_log")
    daily_counts = union_by_name(
        [
            _aggregate_daily_slo_outcomes(requests, "requested_at", API_SLOS),
            _aggregate_daily_slo_outcomes(inferences, "logged_at", MODEL_SLOS),
        ]
    )

    slo_window = Window.partitionBy("slo_name").orderBy(F.unix_date("report_date"))
    rolling_metrics = first_match(
        (
            F.col("slo_name") == slo.name,
            F.struct(
                F.sum("total")
                .over(slo_window.rangeBetween(1 - slo.days, 0))
                .alias("total_count"),
                F.sum("good")
                .over(slo_window.rangeBetween(1 - slo.days, 0))
                .alias("good_count"),
                F.lit(slo.goal).alias("goal"),
            ),
        )
        for slo in API_SLOS + MODEL_SLOS
    )
    attainment = F.col("period.good_count") / F.col("period.total_count")
    return daily_counts.withColumn("period", rolling_metrics).select(
        "slo_name",
        "report_date",
        "period.total_count",
        "period.good_count",
        attainment.alias("attainment"),
        "period.goal",
        (attainment >= F.col("period.goal")).alias("is_met"),
    )


def availability_incidents(
    spark: SparkSession, source: Source, warehouse_dir: str | None = None
) -> DataFrame:
    """Group consecutive five-minute windows with availability below 99% into incidents.

    Requests without a response code are excluded. Each incident raises one alert in
    ``gold/availability_alerts`` across reruns, even if late-arriving log entries move its start
    time earlier. An incident is open if there are no later requests.
    """
    request_log = read_table(spark, source, "api_requests").dropna(
        subset="response_code"
    )
    time_bucket = F.floor(F.unix_seconds("requested_at") / AVAILABILITY_SECONDS).alias(
        "slot"
    )
    is_success = F.col("response_code") < SERVER_ERROR
    total_count = F.col("total")
    success_count = F.col("good")
    # An unpartitioned window is safe here: one row per five minutes, regardless of request volume.
    bucket_window = Window.orderBy("slot")
    breaches = materialize(
        deduplicate_requests(request_log, "requested_at", "response_code")
        .groupBy(time_bucket)
        .agg(F.count("*").alias("total"), F.count_if(is_success).alias("good"))
        .withColumn("is_last", F.lead("slot").over(bucket_window).isNull())
        .filter(100 * success_count < MIN_AVAILABLE_PERCENT * total_count)
        .withColumn("spell", F.col("slot") - F.row_number().over(bucket_window))
        .withColumn("start", F.timestamp_seconds(F.col("slot") * AVAILABILITY_SECONDS))
        .withColumn(
            "end", F.timestamp_seconds((F.col("slot") + 1) * AVAILABILITY_SECONDS)
        ),
        "breaches",
    )
    incidents = breaches.groupBy("spell").agg(
        F.min("start").alias("incident_start"),
        F.min("end").alias("alerted_at"),
        F.max("end").alias("incident_end"),
        F.sum(total_count).alias("request_count"),
        F.sum(total_count - success_count).alias("error_count"),
        (F.sum(success_count) / F.sum(total_count)).alias("availability"),
        F.min(success_count / total_count).alias("worst_availability"),
        F.max("is_last").alias("is_open"),
    )

    alerts_table = Warehouse(spark, warehouse_dir).table(AVAILABILITY_ALERTS)
    existing_alerts = alerts_table.ensure(incidents.drop("spell").schema).read()
    alerted_breaches = breaches.join(
        existing_alerts, breaches.start == existing_alerts.incident_start, "left_semi"
    )
    new_incidents = incidents.join(alerted_breaches, "spell", "left_anti").drop("spell")
    if not new_incidents.isEmpty():
        alerts_table.append(new_incidents)
    return incidents.drop("spell")


def endpoint_health_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise latency and errors per endpoint and flag the slow or unreliable ones.

    A dropped connection, which has no response code, counts as an error.
    """
    request_log = read_table(spark, source, "api_requests")
    requests = deduplicate_requests(
        request_log, "endpoint", "latency_seconds", "response_code"
    )
    requests = materialize(requests.drop("request_id"), "requests")
    is_error = fill_null(F.col("response_code") >= SERVER_ERROR, True)
    endpoint_stats = requests.groupBy("endpoint").agg(
        F.count("*").alias("request_count"),
        *avg_min_max("latency_seconds", "seconds"),
        F.count_if(is_error).alias("error_count"),
    )
    p95_latencies = exact_percentile(
        requests, ["endpoint"], "latency_seconds", 95, "p95_seconds"
    )
    success_rate = (F.col("request_count") - F.col("error_count")) / F.col(
        "request_count"
    )
    return null_safe_join(endpoint_stats, p95_latencies, ["endpoint"]).select(
        "endpoint",
        "request_count",
        "avg_seconds",
        "min_seconds",
        "max_seconds",
        "p95_seconds",
        "error_count",
        success_rate.alias("success_rate"),
        fill_null(F.col("avg_seconds") > SLOW_SECONDS, False).alias("is_slow"),
        (success_rate < RELIABLE_SUCCESS_RATE).alias("is_unreliable"),
    )


def inference_latency_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report latency, throughput, memory usage and cache hit rate for each served model."""
    inferences = read_table(spark, source, "inference_log")
    model_stats = inferences.groupBy("model_name").agg(
        F.count("*").alias("total_predictions"),
        F.avg("inference_time_ms").alias("avg_inference_time_ms"),
        F.max("inference_time_ms").alias("max_inference_time_ms"),
        F.avg("throughput_rps").alias("avg_throughput_rps"),
        F.max("throughput_rps").alias("max_throughput_rps"),
        F.avg("memory_usage_mb").alias("avg_memory_usage_mb"),
        (F.count_if("is_cached") / F.count("*")).alias("cache_hit_rate"),
    )
    p95_latencies = exact_percentile(
        inferences, ["model_name"], "inference_time_ms", 95, "p95_inference_time_ms"
    )
    return model_stats.join(p95_latencies, "model_name", "left").select(
        "model_name",
        "total_predictions",
        "avg_inference_time_ms",
        "p95_inference_time_ms",
        "max_inference_time_ms",
        "avg_throughput_rps",
        "max_throughput_rps",
        "avg_memory_usage_mb",
        "cache_hit_rate",
    )
