"""Reports on social media mentions of podcasts. Mentions are not deduplicated."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earshot.defaults import AS_OF
from earshot.functions.keys import title_slug
from earshot.functions.measures import avg_min_max, summary_stats
from earshot.functions.numeric import bucketize
from earshot.functions.utc import in_time_range, utc_date, utc_hour
from earshot.operators.joins import lookup
from earshot.operators.ranking import top_n_rows
from earshot.operators.reshape import union_by_name
from earshot.plans.current import get_latest_polls
from earshot.sources.raw import Source, read_table

# Each dict maps bucket labels to their inclusive lower bounds.
SENTIMENT_CATEGORIES = {
    "Very Positive": 0.8,
    "Positive": 0.6,
    "Neutral": 0.4,
    "Negative": float("-inf"),
}
INFLUENCE_TIERS = {
    "High Influence (5K+)": 5000,
    "Medium Influence (1K-5K)": 1000,
    "Low Influence (500-1K)": 500,
}
EPISODE_TIERS = {"High Episode Count (20+)": 20, "Medium Episode Count (15-19)": 15}

UNFAVORABLE_SENTIMENT = 0.5


def sentiment_category() -> Column:
    """Return the category for ``sentiment_score``, or null if the score is null."""
    return bucketize("sentiment_score", SENTIMENT_CATEGORIES)


def podcast_sentiment(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sentiment per mentioned podcast, including podcasts not in the catalogue."""
    return (
        read_table(spark, source, "social_mentions")
        .groupBy("podcast_id")
        .agg(
            F.count("*").alias("mention_count"),
            *summary_stats("sentiment_score", "sentiment"),
            F.count_if(sentiment_category() == "Very Positive").alias(
                "very_positive_count"
            ),
            F.count_if(F.col("sentiment_score") < UNFAVORABLE_SENTIMENT).alias(
                "negative_count"
            ),
        )
    )


def notable_mentions(
    spark: SparkSession, source: Source, *, extremes: int = 3, widest: int = 10
) -> DataFrame:
    """Return the mentions with the highest and lowest sentiment and the highest follower count."""
    mentions = read_table(spark, source, "social_mentions").select(
        "mention_id",
        "podcast_id",
        "platform",
        "sentiment_score",
        "follower_count",
        "mention_text",
    )
    tiebreakers = [F.asc_nulls_last(name) for name in mentions.columns]
    ranking_specs = [
        ("Most Positive", "sentiment_score", F.desc, extremes),
        ("Most Negative", "sentiment_score", F.asc, extremes),
        ("Widest Reach", "follower_count", F.desc, widest),
    ]
    return union_by_name(
        top_n_rows(
            mentions.filter(F.col(sort_key).isNotNull()),
            [direction(sort_key), *tiebreakers],
            size,
        ).select(F.lit(label).alias("mention_type"), "*")
        for label, sort_key, direction, size in ranking_specs
    )


def influence_tiers(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate mentions into influence tiers based on the author's follower count."""
    tier = bucketize("follower_count", INFLUENCE_TIERS, "Micro Influence (<500)")
    return (
        read_table(spark, source, "social_mentions")
        .filter(F.col("follower_count").isNotNull())
        .groupBy(tier.alias("influence_tier"))
        .agg(
            F.count("*").alias("mention_count"),
            F.avg("sentiment_score").alias("avg_sentiment"),
            F.sum("follower_count").alias("total_reach"),
            F.avg("follower_count").alias("avg_followers"),
        )
    )


def sentiment_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Compute sentiment and reach statistics per sentiment category, plus an ``All`` total row."""
    mentions = read_table(spark, source, "social_mentions")
    measures = [
        F.count("*").alias("mention_count"),
        *summary_stats("sentiment_score", "sentiment"),
        F.avg("follower_count").alias("avg_reach"),
        F.sum("follower_count").alias("total_potential_reach"),
        F.min("follower_count").alias("min_reach"),
        F.max("follower_count").alias("max_reach"),
    ]
    scored = mentions.filter(F.col("sentiment_score").isNotNull())
    category_metrics = scored.groupBy(
        sentiment_category().alias("sentiment_category")
    ).agg(*measures)
    return category_metrics.unionByName(
        mentions.agg(F.lit("All").alias("sentiment_category"), *measures)
    )


def daily_mention_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate mention count, sentiment and reach by UTC date."""
    return (
        read_table(spark, source, "social_mentions")
        .groupBy(utc_date("mention_timestamp").alias("mention_date"))
        .agg(
            F.count("*").alias("daily_mentions"),
            F.avg("sentiment_score").alias("daily_avg_sentiment"),
            F.sum("follower_count").alias("daily_total_reach"),
        )
    )


def mention_hour_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate mention count and average sentiment by platform and UTC hour of day."""
    return (
        read_table(spark, source, "social_mentions")
        .groupBy("platform", utc_hour("mention_timestamp").alias("mention_hour"))
        .agg(
            F.count("*").alias("hourly_mentions"),
            F.avg("sentiment_score").alias("hourly_avg_sentiment"),
        )
    )


def episode_tier_sentiment(spark: SparkSession, source: Source) -> DataFrame:
    """Compare podcast sentiment across episode count tiers.

    Averages are over (feed, mention) pairs matched on slug. Many feeds can share a slug, so each
    feed is weighted by pre-aggregated slug totals to avoid a many-to-many join.
    """
    mention_totals = (
        read_table(spark, source, "social_mentions")
        .groupBy(F.col("podcast_id").alias("slug"))
        .agg(
            F.count("*").alias("mentions"),
            F.sum("sentiment_score").alias("score_sum"),
            F.count("sentiment_score").alias("scored"),
        )
    )
    polls = read_table(spark, source, "rss_feeds")
    feeds = get_latest_polls(polls).withColumn("slug", title_slug("title"))
    episode_count = F.col("episode_count").cast("double")
    mention_count = F.col("mentions")
    total_weight = F.sum(F.when(episode_count.isNotNull(), mention_count))
    tier = bucketize("episode_count", EPISODE_TIERS, "Low Episode Count (<15)")
    return (
        lookup(feeds, mention_totals, ["slug"], "inner", spread_by=["feed_url"])
        .groupBy(tier.alias("episode_tier"))
        .agg(
            F.sum(mention_count).alias("mention_count"),
            F.try_divide(F.sum("score_sum"), F.sum("scored")).alias("avg_sentiment"),
            F.try_divide(F.sum(episode_count * mention_count), total_weight).alias(
                "avg_episodes"
            ),
        )
    )


def weekly_mention_trends(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = AS_OF,
    days: int = 7,
    size: int = 5
) -> DataFrame:
    """Rank all platforms and the top podcasts by mention count in the ``days`` before ``as_of``."""
    mentions = read_table(spark, source, "social_mentions")
    recent = mentions.filter(
        in_time_range("mention_timestamp", as_of - timedelta(days=days), as_of)
    )

    def aggregate_by(column: str) -> DataFrame:
        return recent.groupBy(F.col(column).alias("dimension_value")).agg(
            F.count("*").alias("mention_count"),
            *avg_min_max("sentiment_score", "sentiment"),
            F.sum("follower_count").alias("total_reach"),
        )

    sort_keys = [F.desc("mention_count"), F.asc_nulls_last("dimension_value")]
    # An unpartitioned window is safe here because there is only one row per platform.
    platform_rank = F.row_number().over(Window.orderBy(*sort_keys))
    rankings = {
        "platform": aggregate_by("platform").select(platform_rank.alias("rank"), "*"),
        "podcast": top_n_rows(
            aggregate_by("podcast_id").dropna(subset="dimension_value"), sort_keys, size
        ),
    }
    return union_by_name(
        df.select(F.lit(name).alias("dimension"), "*") for name, df in rankings.items()
    )
