"""Podcast performance: episodes, audience, completion and engagement for each podcast."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.defaults import RUN_DATE
from earshot.functions.numeric import round_half_up
from earshot.plans.runs import with_load_time
from earshot.plans.warehouse.dimensions import read_unenriched_episodes, read_podcasts
from earshot.plans.warehouse.facts import EPISODE_COLUMNS, read_fact
from earshot.session import materialize, persisted
from earshot.sources.raw import Source
from earshot.sources.tables import TableSpec
from earshot.sources.warehouse import Warehouse

PERFORMANCE = TableSpec("gold", "podcast_performance_metrics")


def podcast_performance(
    podcasts: DataFrame,
    episodes: DataFrame,
    fact: DataFrame,
    *further: Column,
    is_stored: bool = False,
) -> DataFrame:
    """Return metrics and any ``further`` aggregates per current podcast; null metrics become 0.

    Episodes and events are aggregated to one row per podcast before the joins, so popular podcasts
    cannot skew them. If ``is_stored`` is true, the fact table is scanned twice to reduce shuffle.
    """
    episode_metrics = episodes.groupBy("podcast_id").agg(
        F.count("*").alias("total_episodes"),
        round_half_up(F.avg("duration_minutes"), 1).alias("avg_episode_minutes"),
    )
    event_count = F.count("*").alias("total_listening_events")
    distinct_aggs = [
        F.count_distinct("user_id").alias("unique_listeners"),
        F.count_distinct("session_id").alias("total_sessions"),
    ]
    other_aggs = [
        F.count_if(F.col("event_type") == "complete").alias("completions"),
        round_half_up(F.avg("completion_fraction"), 3).alias("avg_completion_rate"),
        round_half_up(F.avg("engagement_score"), 1).alias("avg_engagement_score"),
        *further,
    ]
    event_metrics = fact.groupBy("podcast_id").agg(
        event_count, *distinct_aggs, *other_aggs
    )
    if is_stored:
        event_metrics = _aggregate_in_two_passes(
            fact, [event_count, *other_aggs], distinct_aggs
        ).select(*event_metrics.columns)
    return (
        podcasts.filter("is_current")
        .select("podcast_id", "podcast_title", "category", "author")
        .join(episode_metrics, "podcast_id", "left")
        .join(event_metrics, "podcast_id", "left")
        .fillna(0)
    )


def _short_key() -> Column:
    return F.xxhash64("podcast_id")


def _aggregate_in_two_passes(
    fact: DataFrame, regular_aggs: list[Column], distinct_aggs: list[Column]
) -> DataFrame:
    """Compute ``regular_aggs`` and ``distinct_aggs`` per podcast in separate passes.

    Distinct counts shuffle the podcast ID with every listener and session, so a compact hash is
    used as the grouping key. Falls back to the ID if there is a hash collision.
    """
    valid_events = fact.filter(F.col("podcast_id").isNotNull())
    totals = materialize(
        valid_events.groupBy("podcast_id").agg(*regular_aggs), "totals"
    )
    is_hash_unique = totals.agg(F.count_distinct(_short_key()) == F.count("*")).first()[
        0
    ]
    join_key = _short_key() if is_hash_unique else F.col("podcast_id")
    distinct_counts = valid_events.groupBy(join_key.alias("_key")).agg(*distinct_aggs)
    return (
        totals.withColumn("_key", join_key).join(distinct_counts, "_key").drop("_key")
    )


def podcast_performance_metrics(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Aggregate episode, listener, session, completion and engagement metrics by podcast."""
    episodes = read_unenriched_episodes(spark, source).select(
        *EPISODE_COLUMNS, "duration_minutes"
    )
    with persisted(episodes):
        fact = read_fact(spark, source, episodes)
        metrics = podcast_performance(read_podcasts(spark, source), episodes, fact)
        metrics = with_load_time(metrics, run_date)
        return (
            Warehouse(spark, warehouse_dir)
            .publish(PERFORMANCE, metrics)
            .drop("loaded_at")
        )
