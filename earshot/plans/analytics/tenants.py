"""Per-tenant analytics reports. Each tenant's metrics are isolated from other tenants' rows."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.defaults import AS_OF
from earshot.functions.numeric import round_half_up
from earshot.functions.utc import in_time_range, timestamp_literal, utc_date
from earshot.operators.ranking import top_n_per_key
from earshot.plans.analytics.catalog import read_episode_metrics
from earshot.plans.current import get_latest_polls
from earshot.plans.tenancy import filter_by_tenant
from earshot.plans.warehouse.dimensions import read_episodes
from earshot.sources.raw import Source, read_table
from earshot.sources.tables import TableSpec
from earshot.sources.warehouse import Warehouse

DASHBOARD = TableSpec("gold", "tenant_dashboard_metrics")


def _audience_measures() -> list[Column]:
    return [
        F.count("*").alias("total_events"),
        F.count_distinct("user_id").alias("unique_users"),
        F.avg("completion_percentage").alias("avg_completion"),
    ]


def trending_episodes(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = AS_OF,
    tenant: str | None = None,
    hours: int = 24,
    min_interactions: int = 10,
    size: int = 20,
) -> DataFrame:
    """Rank each tenant's trending episodes by interaction count, completion and unique users."""
    events = filter_by_tenant(read_table(spark, source, "listening_events"), tenant)
    score = (
        F.col("interaction_count")
        * F.col("avg_completion")
        * F.ln(F.col("unique_users") + 1)
    )
    activity = (
        events.filter(
            in_time_range("event_timestamp", as_of - timedelta(hours=hours), as_of)
        )
        .groupBy("tenant_id", "episode_id")
        .agg(
            F.count("*").alias("interaction_count"),
            F.count_distinct("user_id").alias("unique_users"),
            F.avg("completion_percentage").alias("avg_completion"),
            F.sum("listening_duration_minutes").alias("total_minutes"),
        )
        .filter(F.col("interaction_count") >= min_interactions)
        .withColumn("trending_score", round_half_up(score, 2))
    )
    episodes = read_episodes(spark, source).filter(F.col("podcast_title").isNotNull())
    order_by = [F.desc("trending_score"), "episode_id"]
    return top_n_per_key(
        activity.join(episodes, "episode_id"), ["tenant_id"], order_by, size
    ).select(
        "tenant_id",
        "rank",
        "episode_id",
        "episode_title",
        "podcast_title",
        F.col("podcast_category").alias("category"),
        "interaction_count",
        "unique_users",
        "avg_completion",
        "total_minutes",
        "trending_score",
    )


def tenant_segment_engagement(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = AS_OF,
    tenant: str | None = None,
    segment: str | None = None,
    days: int = 30,
) -> DataFrame:
    """Average recent engagement metrics by tenant and user type, weighting each user equally."""
    events = filter_by_tenant(read_table(spark, source, "listening_events"), tenant)
    events = events.filter(
        F.col("event_timestamp") >= timestamp_literal(as_of - timedelta(days=days))
    )
    if segment is not None:
        events = events.filter(F.col("user_type") == segment)
    user_measures = {
        "sessions_per_user": F.count_distinct("session_id"),
        "listening_minutes": F.sum("listening_duration_minutes"),
        "session_duration": F.avg("listening_duration_minutes"),
        "unique_episodes": F.count_distinct("episode_id"),
        "completion_rate": F.avg("completion_percentage"),
        "active_days": F.count_distinct(utc_date("event_timestamp")),
    }
    return (
        events.groupBy("tenant_id", F.col("user_type").alias("user_segment"), "user_id")
        .agg(*(measure.alias(name) for name, measure in user_measures.items()))
        .groupBy("tenant_id", "user_segment")
        .agg(
            F.count("*").alias("user_count"),
            *(F.avg(name).alias(f"avg_{name}") for name in user_measures),
        )
    )


def tenant_dashboard_metrics(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Publish each tenant's metrics for the last 24 hours and the change from the previous 24."""
    day = timedelta(hours=24)
    events = read_table(spark, source, "listening_events")
    is_latest = F.col("event_timestamp") >= timestamp_literal(as_of - day)
    period_metrics = (
        events.filter(in_time_range("event_timestamp", as_of - 2 * day, as_of))
        .groupBy("tenant_id", is_latest.alias("is_latest"))
        .agg(*_audience_measures())
    )

    def build_metric(name: str, default: float | None) -> Column:
        latest, previous = (
            F.coalesce(F.max(F.when(in_period, F.col(name))), F.lit(default)).cast(
                "double"
            )
            for in_period in (F.col("is_latest"), ~F.col("is_latest"))
        )
        return F.struct(
            F.lit(name).alias("metric_name"),
            latest.alias("metric_value"),
            (latest - previous).alias("metric_change_24h"),
        )

    metrics = [
        build_metric("total_events", 0),
        build_metric("unique_users", 0),
        build_metric("avg_completion", None),
    ]
    dashboard = (
        read_table(spark, source, "tenants")
        .join(period_metrics, "tenant_id", "left")
        .groupBy("tenant_id")
        .agg(F.array(*metrics).alias("metrics"))
        .select(
            "tenant_id",
            F.inline("metrics"),
            timestamp_literal(as_of).alias("last_updated"),
        )
    )
    return Warehouse(spark, warehouse_dir).publish(DASHBOARD, dashboard)


def tenant_totals(
    spark: SparkSession, source: Source, *, as_of: datetime = AS_OF, days: int = 30
) -> DataFrame:
    """Return catalog totals and recent listening metrics for each tenant."""
    audience_metrics = (
        read_table(spark, source, "listening_events")
        .filter(
            F.col("event_timestamp") >= timestamp_literal(as_of - timedelta(days=days))
        )
        .groupBy("tenant_id")
        .agg(*_audience_measures())
    )
    feed_metrics = (
        read_episode_metrics(spark, source)
        .groupBy("feed_url")
        .agg(
            F.sum("downloads").alias("downloads"),
            F.sum("rating").alias("rating_sum"),
            F.count("rating").alias("ratings"),
        )
    )
    catalog_metrics = (
        get_latest_polls(read_table(spark, source, "rss_feeds"))
        .join(feed_metrics, "feed_url", "left")
        .groupBy("tenant_id")
        .agg(
            F.count("*").alias("total_podcasts"),
            F.sum("downloads").alias("total_downloads"),
            F.try_divide(F.sum("rating_sum"), F.sum("ratings")).alias("avg_rating"),
        )
    )
    return (
        read_table(spark, source, "tenants")
        .select("tenant_id")
        .join(audience_metrics, "tenant_id", "left")
        .join(catalog_metrics, "tenant_id", "left")
        .fillna(0, ["total_events", "unique_users", "total_podcasts"])
    )
