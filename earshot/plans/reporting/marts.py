"""The five gold reporting tables. Aggregates cover all ingested rows, including duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.keys import title_slug
from earshot.functions.measures import row_count, summary_stats
from earshot.functions.numeric import bucketize, first_match, fill_null
from earshot.operators.joins import lookup, with_size_stats
from earshot.plans.analytics.audience import (
    high_completion_events,
    aggregate_user_activity,
)
from earshot.plans.analytics.social import SENTIMENT_CATEGORIES, sentiment_category
from earshot.plans.current import get_latest_polls
from earshot.session import run_concurrently
from earshot.sources.raw import Source, read_table
from earshot.sources.tables import TableSpec
from earshot.sources.warehouse import Warehouse

SOCIAL_PROFILE = TableSpec("gold", "podcast_social_profile")
EVENTS_WITH_CONTEXT = TableSpec("gold", "events_with_context")
USER_SUMMARY = TableSpec("gold", "user_engagement_summary")
PLATFORM_PERFORMANCE = TableSpec("gold", "platform_performance")
NETWORK_SENTIMENT = TableSpec("gold", "social_sentiment_by_platform")

REPORTED_EVENT_COLUMNS = (
    "event_id",
    "user_id",
    "episode_id",
    "event_type",
    "completion_percentage",
    "event_timestamp",
    "platform",
    "device_type",
)

# Minimum episode count for each maturity tier.
MATURITY = {"Established": 20, "Growing": 10}

FAVORABLE_SENTIMENT = 0.7


def build_social_profiles(polls: DataFrame, mentions: DataFrame) -> DataFrame:
    """Join podcasts to their mentions, pre-aggregated by slug to avoid skew on popular podcasts."""
    mention_stats = mentions.groupBy(F.col("podcast_id").alias("slug")).agg(
        F.count_distinct("mention_id").alias("total_mentions"),
        F.avg("sentiment_score").alias("avg_sentiment"),
        F.sum("follower_count").alias("total_reach"),
    )
    feeds = get_latest_polls(polls).withColumn("slug", title_slug("title"))
    return lookup(feeds, mention_stats, ["slug"], spread_by=["feed_url"]).select(
        "feed_url",
        F.col("title").alias("podcast_title"),
        "episode_count",
        "ingestion_timestamp",
        bucketize("episode_count", MATURITY, "New").alias("podcast_maturity"),
        fill_null("total_mentions", 0).alias("total_mentions"),
        "avg_sentiment",
        "total_reach",
    )


def enrich_events(events: DataFrame) -> DataFrame:
    """Add user, episode and platform aggregates to each event.

    Aggregates are joined back because a window would send all of a platform's rows to one task.
    """
    event_count = F.count("*")
    avg_completion = F.avg("completion_percentage")
    measures = {
        "user_id": [
            event_count.alias("user_total_events"),
            avg_completion.alias("user_avg_completion"),
        ],
        "episode_id": [
            event_count.alias("episode_total_listens"),
            avg_completion.alias("episode_avg_completion"),
        ],
        "platform": [event_count.alias("platform_total_events")],
    }
    aggregates = run_concurrently(
        events.sparkSession,
        lambda key: with_size_stats(events.groupBy(key).agg(*measures[key])),
        measures,
    )
    enriched = events.select(*REPORTED_EVENT_COLUMNS)
    for key, aggregate in zip(measures, aggregates, strict=True):
        enriched = lookup(
            enriched,
            aggregate,
            [key],
            nulls_match=True,
            spread_by=["event_id"],
            traffic=events,
        )
    return enriched


def build_user_summaries(events: DataFrame) -> DataFrame:
    event_count = F.col("total_events")
    avg_completion = F.col("avg_completion")
    segment_rules = [
        ((event_count >= 4) & (avg_completion >= 60), "Power User"),
        ((event_count >= 3) | (avg_completion >= 70), "Active User"),
        ((event_count >= 2) | (avg_completion >= 50), "Regular User"),
    ]
    return aggregate_user_activity(events).withColumn(
        "user_segment", first_match(segment_rules, "Casual User")
    )


def build_platform_summaries(events: DataFrame) -> DataFrame:
    return (
        events.groupBy("platform")
        .agg(
            F.count("*").alias("total_events"),
            F.count_distinct("user_id").alias("unique_users"),
            F.count_distinct("episode_id").alias("unique_episodes"),
            F.avg("completion_percentage").alias("avg_completion"),
            F.stddev_samp("completion_percentage").alias("completion_stddev"),
            high_completion_events(),
        )
        .withColumn("events_per_user", F.try_divide("total_events", "unique_users"))
        .withColumn("market_share", 100.0 * F.col("total_events") / row_count(events))
    )


def build_network_sentiment(mentions: DataFrame) -> DataFrame:
    category = sentiment_category()
    return mentions.groupBy("platform").agg(
        F.count("*").alias("total_mentions"),
        *summary_stats("sentiment_score", "sentiment"),
        F.sum("follower_count").alias("total_reach"),
        F.avg("follower_count").alias("avg_follower_count"),
        *(
            F.count_if(category == label).alias(label.lower().replace(" ", "_"))
            for label in SENTIMENT_CATEGORIES
        ),
        F.count_if(F.col("sentiment_score") >= FAVORABLE_SENTIMENT).alias(
            "favorable_mentions"
        ),
    )


def podcast_social_profile(
    spark: SparkSession, source: Source, warehouse_dir: str | None = None
) -> DataFrame:
    """Join each podcast to its social mentions by title slug and assign a maturity tier."""
    profiles = build_social_profiles(
        read_table(spark, source, "rss_feeds"),
        read_table(spark, source, "social_mentions"),
    )
    return Warehouse(spark, warehouse_dir).publish(SOCIAL_PROFILE, profiles)


def events_with_context(
    spark: SparkSession, source: Source, warehouse_dir: str | None = None
) -> DataFrame:
    """Enrich each listening event with user, episode and platform aggregates."""
    enriched = enrich_events(read_table(spark, source, "listening_events"))
    return Warehouse(spark, warehouse_dir).publish(EVENTS_WITH_CONTEXT, enriched)


def user_engagement_summary(
    spark: SparkSession, source: Source, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarise each listener's activity and assign a segment, from casual to power user."""
    summary = build_user_summaries(read_table(spark, source, "listening_events"))
    return Warehouse(spark, warehouse_dir).publish(USER_SUMMARY, summary)


def platform_performance(
    spark: SparkSession, source: Source, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare listening platforms by audience, completion and market share."""
    summary = build_platform_summaries(read_table(spark, source, "listening_events"))
    return Warehouse(spark, warehouse_dir).publish(PLATFORM_PERFORMANCE, summary)


def social_sentiment_by_platform(
    spark: SparkSession, source: Source, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarise sentiment and reach for each social network."""
    summary = build_network_sentiment(read_table(spark, source, "social_mentions"))
    return Warehouse(spark, warehouse_dir).publish(NETWORK_SENTIMENT, summary)
