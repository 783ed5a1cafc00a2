"""Audience reports on users, platforms and completion. Input rows are not deduplicated."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.defaults import AS_OF
from earshot.functions.measures import row_count, summary_stats
from earshot.functions.numeric import first_match, round_half_up
from earshot.functions.utc import in_time_range
from earshot.operators.ranking import top_n_rows
from earshot.operators.reshape import unpivot_dimensions
from earshot.sources.raw import Source, read_table

HIGH_COMPLETION_PERCENT = 80
COMPLETE_LISTEN_PERCENT = 90

# Maps each completion band's label to its exclusive upper bound, in percent.
PROGRESS_BANDS = {
    "Immediate Skip (0-10%)": 10,
    "Early Skip (10-25%)": 25,
    "Mid Skip (25-50%)": 50,
    "Late Skip (50-75%)": 75,
    "Near Complete (75-90%)": 90,
    "Complete (90%+)": float("inf"),
}


def high_completion_events() -> Column:
    is_high_completion = F.col("completion_percentage") >= HIGH_COMPLETION_PERCENT
    return F.count_if(is_high_completion).alias("high_completion_events")


def aggregate_user_activity(events: DataFrame) -> DataFrame:
    """Aggregate activity counts, completion statistics and first and last event times per user."""
    return events.groupBy("user_id").agg(
        F.count("*").alias("total_events"),
        F.count_distinct("episode_id").alias("unique_episodes"),
        F.count_distinct("platform").alias("platforms_used"),
        F.count_distinct("device_type").alias("device_types_used"),
        F.avg("completion_percentage").alias("avg_completion"),
        F.max("completion_percentage").alias("max_completion"),
        F.min("completion_percentage").alias("min_completion"),
        F.min("event_timestamp").alias("first_activity"),
        F.max("event_timestamp").alias("last_activity"),
    )


def event_breakdowns(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate listening metrics by platform, by device type and by event type."""
    events = read_table(spark, source, "listening_events")
    dimensions = ["platform", "device_type", "event_type"]
    return (
        unpivot_dimensions(events, dimensions, ["user_id", "completion_percentage"])
        .groupBy("dimension", "dimension_value")
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("user_id").alias("unique_users"),
            *summary_stats("completion_percentage", "completion"),
            high_completion_events(),
        )
    )


def top_active_users(
    spark: SparkSession, source: Source, *, size: int = 10
) -> DataFrame:
    """Return the top users by event count."""
    events = read_table(spark, source, "listening_events")
    # Select the top users first so the expensive distinct counts run only on their events.
    top_users = (
        events.groupBy("user_id")
        .count()
        .orderBy(F.desc("count"), "user_id")
        .limit(size)
    )
    activity = aggregate_user_activity(
        events.join(F.broadcast(top_users), "user_id", "left_semi")
    )
    return top_n_rows(activity, [F.desc("total_events"), "user_id"], size).select(
        "rank",
        "user_id",
        "total_events",
        "unique_episodes",
        "avg_completion",
        "max_completion",
        "min_completion",
        "platforms_used",
        "device_types_used",
    )


def engagement_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Count users in four engagement segments, based on event count and average completion."""
    user_metrics = (
        read_table(spark, source, "listening_events")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("events"),
            F.avg("completion_percentage").alias("completion"),
        )
    )
    event_count = F.col("events")
    completion = F.col("completion")
    segment_rules = [
        ((event_count >= 3) & (completion >= 70), "High Engagement"),
        ((event_count >= 2) & (completion >= 50), "Medium Engagement"),
        (completion >= 30, "Low Engagement"),
    ]
    segment = first_match(segment_rules, "Very Low Engagement")
    return user_metrics.groupBy(segment.alias("engagement_segment")).agg(
        F.count("*").alias("user_count"),
        F.avg(event_count).alias("avg_events_per_user"),
        F.avg(completion).alias("avg_completion_rate"),
    )


def top_episodes_by_listens(
    spark: SparkSession, source: Source, *, size: int = 10
) -> DataFrame:
    """Return the top episodes by event count, across all event types."""
    is_complete = F.col("completion_percentage") >= COMPLETE_LISTEN_PERCENT
    episode_metrics = (
        read_table(spark, source, "listening_events")
        .groupBy("episode_id")
        .agg(
            F.count("*").alias("total_listens"),
            F.count_distinct("user_id").alias("unique_listeners"),
            F.avg("completion_percentage").alias("avg_completion"),
            F.count_if(is_complete).alias("complete_listens"),
        )
    )
    return top_n_rows(episode_metrics, [F.desc("total_listens"), "episode_id"], size)


def content_diversity_leaders(
    spark: SparkSession, source: Source, *, size: int = 10, min_events: int = 2
) -> DataFrame:
    """Return the top users by ratio of distinct episodes to total events."""
    user_metrics = (
        read_table(spark, source, "listening_events")
        .groupBy("user_id")
        .agg(
            F.count_distinct("episode_id").alias("unique_episodes"),
            F.count("*").alias("total_events"),
        )
        .filter(F.col("total_events") >= min_events)
        .withColumn("diversity_ratio", F.col("unique_episodes") / F.col("total_events"))
    )
    return top_n_rows(user_metrics, [F.desc("diversity_ratio"), "user_id"], size)


def skip_behavior_bands(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate events into six bands by completion percentage."""
    completion = F.col("completion_percentage")
    band_order = first_match(
        (completion < upper_bound, order)
        for order, upper_bound in enumerate(PROGRESS_BANDS.values(), 1)
    )
    return (
        read_table(spark, source, "listening_events")
        .filter(completion.isNotNull())
        .withColumn("band_order", band_order)
        .groupBy("band_order")
        .agg(
            F.elt("band_order", *map(F.lit, PROGRESS_BANDS)).alias(
                "listening_behavior"
            ),
            F.count("*").alias("event_count"),
            F.count_distinct("user_id").alias("unique_users"),
            F.avg(completion).alias("avg_completion_in_range"),
        )
        .orderBy("band_order")
    )


def user_type_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Compare user types by user count, completion, listening time and share of events."""
    events = read_table(spark, source, "listening_events")
    completion = F.col("completion")
    engagement_level = first_match(
        [(completion > 80, "high"), (completion > 50, "medium")], "low"
    )
    event_share = 100.0 * F.col("events_count") / row_count(events)
    return (
        events.groupBy("user_type")
        .agg(
            F.count("*").alias("events_count"),
            F.count_distinct("user_id").alias("users_count"),
            F.avg("completion_percentage").alias("completion"),
            F.avg("listening_duration_minutes").alias("minutes"),
        )
        .select(
            "user_type",
            "events_count",
            "users_count",
            round_half_up(completion, 2).alias("avg_completion"),
            round_half_up(F.col("minutes"), 2).alias("avg_session_duration"),
            round_half_up(event_share, 2).alias("percentage_of_total"),
            engagement_level.alias("engagement_level"),
        )
    )


def user_type_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Compare user types by session count and events per session."""
    return (
        read_table(spark, source, "listening_events")
        .groupBy("user_type")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("session_id").alias("sessions"),
            F.avg("completion_percentage").alias("avg_completion"),
            F.try_divide(F.count("session_id"), F.count_distinct("session_id")).alias(
                "events_per_session"
            ),
        )
    )


def top_platform_user_types(
    spark: SparkSession, source: Source, *, size: int = 5
) -> DataFrame:
    """Return the top (platform, user type) pairs by event count."""
    pair_metrics = (
        read_table(spark, source, "listening_events")
        .groupBy("platform", "user_type")
        .agg(
            F.count("*").alias("events"),
            F.avg("completion_percentage").alias("avg_completion"),
        )
    )
    sort_keys = [
        F.desc("events"),
        F.asc_nulls_last("platform"),
        F.asc_nulls_last("user_type"),
    ]
    return top_n_rows(pair_metrics, sort_keys, size)


def busiest_markets(
    spark: SparkSession, source: Source, *, event_threshold: int = 1000, size: int = 100
) -> DataFrame:
    """Rank (country, platform) pairs with more than ``event_threshold`` events by event count."""
    events = read_table(spark, source, "listening_events")
    market_keys = ["location_country", "platform"]
    markets = (
        events.groupBy(*market_keys)
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("user_id").alias("unique_users"),
            F.avg("completion_percentage").alias("avg_completion"),
        )
        .filter(F.col("events") > event_threshold)
        .withColumn("market_share", 100.0 * F.col("events") / row_count(events))
    )
    return top_n_rows(
        markets, [F.desc("events"), *map(F.asc_nulls_last, market_keys)], size
    )


def last_hour_activity(
    spark: SparkSession, source: Source, *, as_of: datetime = AS_OF, hours: int = 1
) -> DataFrame:
    """Aggregate events in the ``hours`` before ``as_of``, by platform and by user type."""
    events = read_table(spark, source, "listening_events")
    recent = events.filter(
        in_time_range("event_timestamp", as_of - timedelta(hours=hours), as_of)
    )
    measure_columns = ["user_id", "session_id", "completion_percentage"]
    return (
        unpivot_dimensions(recent, ["platform", "user_type"], measure_columns)
        .groupBy("dimension", "dimension_value")
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("user_id").alias("unique_users"),
            F.count_distinct("session_id").alias("session_count"),
            F.avg("completion_percentage").alias("avg_completion"),
        )
    )
