"""Per-tenant resource usage and quota utilization."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.defaults import AS_OF
from earshot.functions.numeric import first_match, fill_null, round_half_up
from earshot.functions.utc import in_time_range
from earshot.plans.current import get_latest_episodes, get_latest_polls
from earshot.sources.raw import Source, read_table

# Each resource's limit is stored in the ``max_<resource>`` column of the tenants table.
RESOURCES = ("podcasts", "episodes", "storage_gb", "users", "api_calls_per_hour")
UNLIMITED = -1
BYTES_PER_GB = 2**30


def _hosting_usage(polls: DataFrame, raw_episodes: DataFrame) -> DataFrame:
    feed_usage = (
        get_latest_episodes(raw_episodes)
        .groupBy("feed_url")
        .agg(
            F.count("*").alias("episodes"),
            F.sum(F.col("file_size") / BYTES_PER_GB).alias("gb"),
        )
    )
    return (
        get_latest_polls(polls)
        .join(feed_usage, "feed_url", "left")
        .groupBy("tenant_id")
        .agg(
            F.count("*").alias("podcasts"),
            F.sum("episodes").alias("episodes"),
            F.sum("gb").alias("storage_gb"),
        )
    )


def _api_usage(requests: DataFrame, as_of: datetime) -> DataFrame:
    in_last_hour = in_time_range("requested_at", as_of - timedelta(hours=1), as_of)
    return requests.groupBy("tenant_id").agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct(F.when(in_last_hour, F.col("request_id"))).alias(
            "api_calls_per_hour"
        ),
    )


def tenant_quota_usage(
    spark: SparkSession, source: Source, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Report quota usage per tenant and resource, and whether one more unit is allowed."""
    hosting_usage = _hosting_usage(
        read_table(spark, source, "rss_feeds"),
        read_table(spark, source, "rss_episodes"),
    )
    api_usage = _api_usage(read_table(spark, source, "api_requests"), as_of)
    resources = (
        F.struct(
            F.lit(name).alias("resource"),
            fill_null(name, 0).cast("double").alias("current_usage"),
            F.col(f"max_{name}").alias("quota_limit"),
        )
        for name in RESOURCES
    )
    usage = F.col("current_usage")
    limit = F.col("quota_limit")
    utilization = first_match(
        [(limit >= 1, round_half_up(100 * usage / limit, 2)), (limit != UNLIMITED, 0.0)]
    )
    has_capacity = (limit == UNLIMITED) | (usage + 1 <= limit)
    return (
        read_table(spark, source, "tenants")
        .join(hosting_usage, "tenant_id", "left")
        .join(api_usage, "tenant_id", "left")
        .select("tenant_id", "tenant_status", F.inline(F.array(*resources)))
        .withColumn("utilization_percent", utilization)
        .withColumn("can_add_one", (F.col("tenant_status") == "active") & has_capacity)
        .drop("tenant_status")
    )
