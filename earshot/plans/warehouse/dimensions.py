"""The podcast and episode dimensions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.defaults import RUN_DATE
from earshot.functions.keys import fingerprint
from earshot.functions.numeric import bucketize
from earshot.operators.joins import lookup
from earshot.plans.current import get_latest_episodes, get_latest_polls
from earshot.plans.runs import with_load_time
from earshot.plans.warehouse.staging import staged_episodes, staged_podcasts
from earshot.sources.raw import Source, has_prebuilt_table, read_table
from earshot.sources.tables import TableSpec
from earshot.sources.warehouse import Warehouse

DIM_PODCAST = TableSpec("gold", "dim_podcast")
DIM_EPISODES = TableSpec("gold", "dim_episodes")

NEVER_EXPIRES = date(9999, 12, 31)

# Minimum duration in seconds for each bucket.
DURATION_BUCKETS = {"long": 3600, "medium": 1800}


def build_podcast_dimension(staged: DataFrame, run_date: date = RUN_DATE) -> DataFrame:
    """Build one current row per podcast from its latest staged poll."""
    latest_polls = get_latest_polls(staged).withColumn(
        "effective_date", F.lit(run_date)
    )
    return latest_polls.select(
        fingerprint("podcast_id", "effective_date").alias("podcast_key"),
        "podcast_id",
        "podcast_title",
        "podcast_description",
        "category",
        "language",
        "author",
        "website_url",
        F.col("feed_url").alias("rss_feed_url"),
        "image_url",
        "explicit_flag",
        "total_episodes",
        "effective_date",
        F.lit(NEVER_EXPIRES).alias("expiry_date"),
        F.lit(True).alias("is_current"),
        F.col("source_type").alias("source_system"),
        F.col("ingestion_timestamp").alias("source_updated_at"),
    )


def build_episode_dimension(staged: DataFrame, podcasts: DataFrame) -> DataFrame:
    """Build one row per episode, with its duration bucket and any matching podcast attributes."""
    attributes = podcasts.select(
        "podcast_id",
        "podcast_title",
        F.col("category").alias("podcast_category"),
        F.col("author").alias("podcast_author"),
    )
    episodes = get_latest_episodes(staged)
    joined = lookup(
        episodes, attributes, ["podcast_id"], spread_by=["episode_id"], traffic=staged
    )
    return joined.select(
        "episode_key",
        "episode_id",
        *attributes.columns,
        "episode_title",
        "episode_description",
        "episode_number",
        "duration_seconds",
        "duration_minutes",
        bucketize("duration_seconds", DURATION_BUCKETS, "short").alias(
            "duration_bucket"
        ),
        "published_date",
        "audio_url",
    )


def derive_podcasts(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    return build_podcast_dimension(
        staged_podcasts(read_table(spark, source, "rss_feeds")), run_date
    )


def derive_episodes(spark: SparkSession, source: Source) -> DataFrame:
    staged = staged_episodes(read_table(spark, source, "rss_episodes"))
    return build_episode_dimension(staged, read_podcasts(spark, source))


def read_podcasts(spark: SparkSession, source: Source) -> DataFrame:
    """Read the prebuilt podcast dimension if available, or derive it from the raw polls."""
    if has_prebuilt_table(source, DIM_PODCAST.name):
        return read_table(spark, source, DIM_PODCAST.name)
    return derive_podcasts(spark, source)


def read_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Read the prebuilt episode dimension if available, or derive it from the raw tables."""
    if has_prebuilt_table(source, DIM_EPISODES.name):
        return read_table(spark, source, DIM_EPISODES.name)
    return derive_episodes(spark, source)


def read_unenriched_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Read episodes without requiring feed polls, for jobs that need no podcast attributes."""
    if has_prebuilt_table(source, DIM_EPISODES.name):
        return read_table(spark, source, DIM_EPISODES.name)
    return get_latest_episodes(
        staged_episodes(read_table(spark, source, "rss_episodes"))
    )


def dim_podcast(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Rebuild the podcast dimension from the latest staged record of each podcast."""
    podcasts = with_load_time(derive_podcasts(spark, source, run_date), run_date)
    return (
        Warehouse(spark, warehouse_dir).publish(DIM_PODCAST, podcasts).drop("loaded_at")
    )


def dim_episodes(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Rebuild the episode dimension from the latest valid record of each episode."""
    episodes = with_load_time(derive_episodes(spark, source), run_date)
    return (
        Warehouse(spark, warehouse_dir)
        .publish(DIM_EPISODES, episodes)
        .drop("loaded_at")
    )
