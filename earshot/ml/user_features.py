"""Seventeen behavioural features per listener over a 90-day lookback window.

Every user who has ever listened gets a row; inactive users get all zeros. Only ``user_id`` is read
from events before the window.
"""

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.defaults import AS_OF
from earshot.functions.numeric import clip, sum_columns
from earshot.functions.utc import in_time_range, is_weekend, utc_date, utc_hour
from earshot.operators.joins import lookup, with_size_stats
from earshot.plans.warehouse.dimensions import read_podcasts
from earshot.sources.raw import Source, read_table

PERIOD_DAYS = 90

SKIP_PERCENT = 10
SHORT_MINUTES, LONG_MINUTES = 15, 60
GENRES_FOR_FULL_DIVERSITY = 10
PLATFORMS_FOR_FULL_DIVERSITY = 3
PEAK_HOURS = 3
MORNING, EVENING = (6, 11), (18, 23)

USER_FEATURES = (
    "listening_frequency",
    "sessions_per_day",
    "avg_session_duration",
    "avg_completion_rate",
    "skip_rate",
    "content_diversity",
    "episode_exploration",
    "genre_diversity",
    "avg_episode_duration",
    "duration_consistency",
    "short_episode_preference",
    "long_episode_preference",
    "platform_diversity",
    "primary_platform_loyalty",
    "morning_listening",
    "evening_listening",
    "weekend_listening",
)

# Preference name -> (source feature, label if the feature exceeds 0.5, label otherwise).
PREFERENCES = {
    "content_type": ("genre_diversity", "varied", "focused"),
    "episode_length": ("short_episode_preference", "short", "long"),
    "listening_time": ("morning_listening", "morning", "evening"),
    "platform_preference": ("platform_diversity", "multi-platform", "single-platform"),
}


def get_recent_listens(events: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    in_period = in_time_range(
        "event_timestamp", as_of - timedelta(days=PERIOD_DAYS), as_of
    )
    columns = {
        "day": utc_date("event_timestamp"),
        "hour": utc_hour("event_timestamp"),
        "minutes": F.col("listening_duration_minutes"),
        "percent": F.col("completion_percentage"),
        "podcast_id": F.col("podcast_id"),
        "episode_id": F.col("episode_id"),
        "platform": F.col("platform"),
    }
    return events.filter(in_period).withColumns(columns).select("user_id", *columns)


def _build_user_features(
    spark: SparkSession,
    source: Source,
    as_of: datetime,
    *builders: Callable[..., DataFrame],
) -> DataFrame:
    """Join each builder's features. They are co-partitioned, so the joins need no extra shuffle."""
    events = read_table(spark, source, "listening_events")
    users = events.select("user_id").distinct()
    listens = get_recent_listens(events, as_of)
    for builder in builders:
        users = users.join(builder(listens), "user_id", "left")
    return users.fillna(0.0)


def _aggregate_per_user(df: DataFrame, features: dict[str, Column]) -> DataFrame:
    return df.groupBy("user_id").agg(
        *(expr.alias(name) for name, expr in features.items())
    )


def engagement_features(listens: DataFrame) -> DataFrame:
    listen_count = F.count("day")
    features = {
        "listening_frequency": F.count_distinct("day") / PERIOD_DAYS,
        "sessions_per_day": listen_count / PERIOD_DAYS,
        "avg_session_duration": F.avg("minutes"),
        "avg_completion_rate": F.avg("percent") / 100,
        "skip_rate": F.try_divide(
            F.count_if(F.col("percent") < SKIP_PERCENT), listen_count
        ),
        "content_diversity": F.try_divide(F.count_distinct("podcast_id"), listen_count),
        "episode_exploration": F.try_divide(
            F.count_distinct("episode_id"), listen_count
        ),
    }
    return _aggregate_per_user(listens, features)


def content_features(listens: DataFrame, podcasts: DataFrame) -> DataFrame:
    listen_count = F.count("day")
    minutes = F.col("minutes")
    genre_count = F.count_distinct("category")
    stddev = F.when(F.max(minutes) > F.min(minutes), F.stddev_samp(minutes)).otherwise(
        1.0
    )
    features = {
        "genre_diversity": F.least(genre_count / GENRES_FOR_FULL_DIVERSITY, F.lit(1.0)),
        "avg_episode_duration": F.avg(minutes),
        "duration_consistency": F.when(listen_count > 0, 1 / (1 + stddev)),
        "short_episode_preference": F.try_divide(
            F.count_if(minutes < SHORT_MINUTES), listen_count
        ),
        "long_episode_preference": F.try_divide(
            F.count_if(minutes > LONG_MINUTES), listen_count
        ),
    }
    categories = with_size_stats(podcasts.select("podcast_id", "category"))
    projected_listens = listens.select("user_id", "podcast_id", "day", "minutes")
    return _aggregate_per_user(
        lookup(projected_listens, categories, ["podcast_id"]), features
    )


def platform_features(listens: DataFrame) -> DataFrame:
    """Compute platform and listening-time features.

    The 24 hourly counts are pivoted into columns so platforms and hours share one aggregation.
    """
    hours = range(24)
    per_platform = listens.groupBy("user_id", "platform").agg(
        F.count("day").alias("listens"),
        F.count_if(is_weekend("day")).alias("on_weekends"),
        *(F.expr(f"count_if(hour = {hour}) AS at_{hour}") for hour in hours),
    )
    platform_listens = F.when(F.col("platform").isNotNull(), F.col("listens"))
    hourly_counts = (
        F.expr(f"struct(-sum(at_{hour}) AS negated, {hour} AS hour)") for hour in hours
    )
    peak_hours = F.slice(F.sort_array(F.array(*hourly_counts)), 1, PEAK_HOURS)

    def has_peak_in(hour_range: tuple[int, int]) -> Column:
        return F.exists(
            peak_hours, lambda x: (x.negated < 0) & x.hour.between(*hour_range)
        ).cast("double")

    platform_count = F.count("platform")
    features = {
        "platform_diversity": F.least(
            platform_count / PLATFORMS_FOR_FULL_DIVERSITY, F.lit(1.0)
        ),
        "primary_platform_loyalty": F.try_divide(
            F.max(platform_listens), F.sum(platform_listens)
        ),
        "morning_listening": has_peak_in(MORNING),
        "evening_listening": has_peak_in(EVENING),
        "weekend_listening": F.try_divide(F.sum("on_weekends"), F.sum("listens")),
    }
    return _aggregate_per_user(per_platform, features)


def with_risk_and_preferences(features: DataFrame) -> DataFrame:
    """Add a churn ``risk_score`` from 0 (lowest risk) to 1, and the preference labels."""
    loyalty_signals = [
        F.col("listening_frequency"),
        F.col("avg_completion_rate"),
        1 - F.col("skip_rate"),
    ]
    risk = clip(1 - sum_columns(loyalty_signals) / len(loyalty_signals), 0.0, 1.0)
    labels = {
        name: F.when(F.col(feature) > 0.5, high_label).otherwise(low_label)
        for name, (feature, high_label, low_label) in PREFERENCES.items()
    }
    return features.withColumns({"risk_score": risk, **labels})


def user_engagement_features(
    spark: SparkSession, source: Source, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each user's listening frequency, duration and completion features."""
    return _build_user_features(spark, source, as_of, engagement_features)


def user_content_features(
    spark: SparkSession, source: Source, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each user's genre diversity and listening duration preferences."""
    content_builder = partial(content_features, podcasts=read_podcasts(spark, source))
    return _build_user_features(spark, source, as_of, content_builder)


def user_platform_features(
    spark: SparkSession, source: Source, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each user's platform loyalty and listening-time features."""
    return _build_user_features(spark, source, as_of, platform_features)


def read_user_features(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute all seventeen features for each user."""
    content_builder = partial(content_features, podcasts=read_podcasts(spark, source))
    users = _build_user_features(
        spark, source, as_of, engagement_features, content_builder, platform_features
    )
    # Both average the same column, but separate aggregations could differ by floating-point error.
    return users.withColumn("avg_episode_duration", F.col("avg_session_duration"))


def user_churn_preferences(
    spark: SparkSession, source: Source, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute a churn risk score and four preference labels for each user."""
    users = with_risk_and_preferences(read_user_features(spark, source, as_of))
    return users.select("user_id", "risk_score", *PREFERENCES)
