"""Warehouse query costs, execution time baselines and performance regressions."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.defaults import AS_OF
from earshot.functions.measures import avg_min_max
from earshot.functions.numeric import fill_null
from earshot.functions.utc import timestamp_literal
from earshot.operators.joins import lookup, with_size_stats
from earshot.operators.ordered import exact_percentile
from earshot.operators.reshape import cross_join_summaries
from earshot.sources.raw import Source, read_table
from earshot.sources.tables import TableSpec
from earshot.sources.warehouse import Warehouse

REGRESSION_ALERTS = TableSpec("gold", "query_regression_alerts")

USD_PER_TIB = 5
BASELINE_END = AS_OF - timedelta(days=7)
REGRESSION_DEVIATIONS = 2
TIMING_TOLERANCE = 1e-9


def _time_stddev() -> Column:
    return fill_null(F.stddev_samp("execution_time"), 0.0)


def query_cost_report(
    spark: SparkSession, source: Source, *, size: int = 5
) -> DataFrame:
    """Report query time, bytes processed and cost, with the slowest and most expensive jobs."""
    runs = read_table(spark, source, "query_log")
    totals = runs.agg(
        F.count("*").alias("total_queries"),
        F.sum("execution_time").alias("total_execution_time"),
        F.avg("execution_time").alias("avg_execution_time"),
        F.sum("bytes_processed").alias("total_bytes_processed"),
        F.avg("bytes_processed").alias("avg_bytes_processed"),
        F.avg(F.col("cache_hit").cast("int")).alias("cache_hit_rate"),
        (F.sum("bytes_processed") / 2**40 * USD_PER_TIB).alias("estimated_cost_usd"),
    )

    def get_top_jobs(column: str, alias: str) -> DataFrame:
        top_runs = (
            runs.select(column, "job_id").orderBy(F.desc(column), "job_id").limit(size)
        )
        sorted_jobs = F.array_sort(F.collect_list(F.struct(-F.col(column), "job_id")))
        return top_runs.agg(sorted_jobs["job_id"].alias(alias))

    slowest = get_top_jobs("execution_time", "slowest_jobs")
    most_expensive = get_top_jobs("bytes_processed", "most_expensive_jobs")
    return cross_join_summaries([totals, slowest, most_expensive]).filter(
        F.col("total_queries") > 0
    )


def query_time_baselines(spark: SparkSession, source: Source) -> DataFrame:
    """Compute execution time statistics and total bytes processed for each query hash."""
    runs = read_table(spark, source, "query_log")
    query_stats = runs.groupBy("query_hash").agg(
        F.count("*").alias("run_count"),
        *avg_min_max("execution_time", "time"),
        _time_stddev().alias("stddev_time"),
        F.sum("bytes_processed").alias("total_bytes"),
    )
    p95_times = exact_percentile(
        runs, ["query_hash"], "execution_time", 95, "p95_time", interpolate=False
    )
    return query_stats.join(p95_times, "query_hash", "left").select(
        *query_stats.drop("total_bytes").columns, "p95_time", "total_bytes"
    )
