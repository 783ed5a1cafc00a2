"""Exploratory reports: summary metrics, row counts, sample rows and the feed inventory."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.defaults import AS_OF
from earshot.functions.utc import in_time_range
from earshot.operators.ranking import top_n_rows
from earshot.operators.reshape import cross_join_summaries, union_by_name
from earshot.plans.current import get_latest_polls
from earshot.plans.quality.profiles import profile_time_range
from earshot.sources.raw import Source, read_table

# Maps each profiled table to its timestamp column.
EXPLORED_TABLES = {
    "rss_feeds": "ingestion_timestamp",
    "listening_events": "event_timestamp",
    "social_mentions": "mention_timestamp",
}


def system_metrics(
    spark: SparkSession, source: Source, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return summary metrics for catalogue, listening and social data in a single row."""
    in_last_hour = in_time_range("event_timestamp", as_of - timedelta(hours=1), as_of)
    measures = {
        "rss_feeds": [F.count_distinct("feed_url").alias("total_podcasts")],
        "rss_episodes": [F.count_distinct("episode_id").alias("total_episodes")],
        "listening_events": [
            F.count("*").alias("total_events"),
            F.count_distinct("user_id").alias("unique_users"),
            F.avg("completion_percentage").alias("avg_completion"),
            F.count_distinct("platform").alias("platforms_count"),
            F.count_if(in_last_hour).alias("recent_events"),
        ],
        "social_mentions": [
            F.count("*").alias("total_mentions"),
            F.avg("sentiment_score").alias("avg_sentiment"),
            F.count_distinct("platform").alias("social_platforms"),
        ],
    }
    return cross_join_summaries(
        read_table(spark, source, name).agg(*measures[name]) for name in measures
    )


def table_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row count and time range of the feed, event and mention tables."""
    return union_by_name(
        profile_time_range(read_table(spark, source, name), name, time_column)
        for name, time_column in EXPLORED_TABLES.items()
    )


def table_previews(spark: SparkSession, source: Source, *, size: int = 3) -> DataFrame:
    """Return the latest ``size`` rows from each of the feed, event and mention tables as JSON."""

    def preview_table(name: str, time_column: str) -> DataFrame:
        df = read_table(spark, source, name)
        return top_n_rows(df, [F.desc(time_column), *df.columns], size).select(
            F.lit(name).alias("table_name"),
            "rank",
            F.to_json(F.struct(*df.columns), {"timeZone": "UTC"}).alias("row_json"),
        )

    return union_by_name(
        preview_table(name, time_column)
        for name, time_column in EXPLORED_TABLES.items()
    )


def feed_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest poll of each feed, sorted by reported episode count descending."""
    return (
        get_latest_polls(read_table(spark, source, "rss_feeds"))
        .select(
            "feed_url", "title", "episode_count", "source_type", "ingestion_timestamp"
        )
        .orderBy(F.desc("episode_count"), "feed_url")
    )
