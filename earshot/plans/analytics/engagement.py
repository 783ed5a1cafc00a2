"""Dashboards and daily rollups built on deduplicated listening events."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.numeric import round_half_up
from earshot.functions.utc import utc_date
from earshot.operators.joins import lookup
from earshot.operators.merge import refresh_rollup
from earshot.operators.ranking import top_n_rows
from earshot.operators.reshape import unpivot_dimensions, union_by_name
from earshot.plans.current import latest_events
from earshot.plans.warehouse.backfill import loaded_before
from earshot.plans.warehouse.dimensions import read_episodes
from earshot.plans.warehouse.facts import (
    FACT,
    build_listening_fact,
    read_episode_keys,
    read_fact,
)
from earshot.plans.warehouse.staging import stage_events
from earshot.session import materialize
from earshot.sources.raw import Source, has_prebuilt_table, read_table
from earshot.sources.tables import TableSpec
from earshot.sources.warehouse import Warehouse

DAILY_PODCASTS = TableSpec(
    "gold", "daily_podcast_metrics", "metric_date", ("podcast_id",)
)
DAILY_USERS = TableSpec(
    "silver", "daily_user_engagement", "metric_date", ("tenant_id", "user_id")
)
DAILY_TENANT_PODCASTS = TableSpec(
    "gold", "daily_tenant_podcast_report", "report_date", ("tenant_id", "podcast_id")
)

DAILY_METRICS_FIRST_BUILD = datetime(2025, 6, 24, tzinfo=UTC)


def _aggregate_score_totals(fact: DataFrame, *keys: str) -> DataFrame:
    """Pre-aggregate event counts and score sums so they can be rolled up to a coarser grain."""
    return fact.groupBy(*keys).agg(
        F.count("*").alias("events"),
        F.sum("engagement_score").alias("score_sum"),
        F.count("engagement_score").alias("scored"),
    )


def _roll_up_engagement(totals: DataFrame, *keys: str) -> DataFrame:
    return totals.groupBy(*keys).agg(
        F.coalesce(F.sum("events"), F.lit(0)).alias("events"),
        round_half_up(F.try_divide(F.sum("score_sum"), F.sum("scored")), 1).alias(
            "avg_engagement"
        ),
    )


def engagement_dashboard(spark: SparkSession, source: Source) -> DataFrame:
    """Compute event count and average engagement overall, by platform and by event type."""
    dimensions = ["platform", "event_type"]
    totals = _aggregate_score_totals(read_fact(spark, source), *dimensions)
    breakdowns = unpivot_dimensions(
        totals.withColumn("total", F.lit(None).cast("string")),
        ["total", *dimensions],
        ["events", "score_sum", "scored"],
    )
    # Ensure the total row exists even when there are no events.
    total_row = spark.range(1).select(F.lit("total").alias("dimension"))
    return _roll_up_engagement(
        union_by_name([breakdowns, total_row]), "dimension", "dimension_value"
    )


def top_episodes_by_engagement(
    spark: SparkSession, source: Source, *, size: int = 10
) -> DataFrame:
    """Rank episodes by average engagement, grouped by titles and duration bucket instead of ID."""
    group_keys = ["podcast_title", "episode_title", "duration_bucket"]
    totals = _aggregate_score_totals(read_fact(spark, source), "episode_id")
    episodes = _roll_up_engagement(
        totals.join(read_episodes(spark, source), "episode_id"), *group_keys
    )
    sort_keys = [
        F.desc("avg_engagement"),
        F.desc("events"),
        *map(F.asc_nulls_last, group_keys),
    ]
    return top_n_rows(episodes, sort_keys, size)


def refresh_daily_podcasts(
    warehouse: Warehouse, events: DataFrame, episodes: DataFrame, rebuild: bool = False
) -> None:
    """Recompute the old and new date partitions of events ingested since the last refresh."""
    event_date = utc_date("event_timestamp")

    def aggregate_daily(event_versions: DataFrame) -> DataFrame:
        return (
            build_listening_fact(event_versions, episodes)
            .filter(F.col("podcast_id").isNotNull())
            .groupBy(event_date.alias("metric_date"), "podcast_id")
            .agg(
                F.count("*").alias("total_events"),
                F.count_distinct("user_id").alias("unique_listeners"),
                F.avg("completion_fraction").alias("avg_completion_rate"),
                F.avg("engagement_score").alias("avg_engagement_score"),
                F.sum("listening_duration_minutes").alias("total_play_time_minutes"),
            )
        )

    table = warehouse.table(DAILY_PODCASTS)
    staged = stage_events(events)
    refresh_rollup(
        table,
        staged,
        "event_id",
        event_date,
        "ingestion_timestamp",
        aggregate_daily,
        rebuild,
    )


def daily_podcast_metrics(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str | None = None,
    *,
    first_build: datetime = DAILY_METRICS_FIRST_BUILD,
    rebuild: bool = False,
) -> DataFrame:
    """Refresh daily podcast metrics, recomputing past dates for late-arriving or corrected events.

    A missing table is initialised from events loaded before ``first_build``. Pass ``rebuild=True``
    to apply episode catalogue changes to dates with no new or updated events.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    events = read_table(spark, source, "listening_events")
    episodes = materialize(read_episode_keys(spark, source), "episodes")
    if not warehouse.table(DAILY_PODCASTS).exists():
        refresh_daily_podcasts(warehouse, loaded_before(events, first_build), episodes)
    refresh_daily_podcasts(warehouse, events, episodes, rebuild)
    return warehouse.register(DAILY_PODCASTS)


def daily_user_engagement(
    spark: SparkSession, source: Source, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish daily listening metrics per user and tenant."""
    daily_metrics = (
        latest_events(read_table(spark, source, "listening_events"))
        .groupBy(
            "user_id", "tenant_id", utc_date("event_timestamp").alias("metric_date")
        )
        .agg(
            F.sum("listening_duration_minutes").alias("total_listening_minutes"),
            F.count_distinct("session_id").alias("session_count"),
            F.count_distinct("episode_id").alias("unique_episodes"),
            F.avg(F.col("completion_percentage") / 100).alias("avg_completion_rate"),
        )
    )
    return Warehouse(spark, warehouse_dir).publish(DAILY_USERS, daily_metrics)


def daily_tenant_podcast_report(
    spark: SparkSession, source: Source, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish daily downloads, listeners, hours, rating and engagement per tenant and podcast."""
    keys = ["podcast_id", "tenant_id", "report_date"]
    listens = (
        read_fact(spark, source)
        .filter(F.col("podcast_id").isNotNull())
        .withColumn("report_date", utc_date("event_timestamp"))
        .select(
            *keys,
            "user_id",
            "episode_id",
            "listening_duration_minutes",
            "engagement_score",
            (F.col("event_type") == "download").alias("is_download"),
        )
    )
    if not has_prebuilt_table(source, FACT.name):
        listens = materialize(listens, "listens")
    audience_metrics = listens.groupBy(*keys).agg(
        F.count_if("is_download").alias("total_downloads"),
        F.count_distinct("user_id").alias("unique_listeners"),
        (F.sum("listening_duration_minutes") / 60).alias("total_listening_hours"),
        F.avg("engagement_score").alias("engagement_score"),
    )
    # Deduplicate so each episode's rating counts once per day, regardless of play count.
    daily_episodes = listens.select(*keys, "episode_id").distinct()
    episode_ratings = read_table(spark, source, "episode_performance").select(
        "episode_id", "rating"
    )
    avg_ratings = (
        lookup(
            daily_episodes, episode_ratings, ["episode_id"], "inner", traffic=listens
        )
        .groupBy(*keys)
        .agg(F.avg("rating").alias("avg_rating"))
    )
    report = audience_metrics.join(avg_ratings, keys, "left").select(
        *keys,
        "total_downloads",
        "unique_listeners",
        "total_listening_hours",
        "avg_rating",
        "engagement_score",
    )
    return Warehouse(spark, warehouse_dir).publish(DAILY_TENANT_PODCASTS, report)
