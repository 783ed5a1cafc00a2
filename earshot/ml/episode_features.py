"""Episode features available at release time: calendar, text and podcast performance history."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earshot.defaults import RUN_DATE
from earshot.functions.numeric import fill_null
from earshot.functions.text import word_count, lexicon_sentiment
from earshot.functions.utc import is_weekend, utc_hour
from earshot.operators.joins import bloom_semi_join, lookup
from earshot.operators.reshape import union_by_name
from earshot.plans.analytics.catalog import build_episode_metrics, read_episode_metrics
from earshot.plans.current import get_latest_episodes
from earshot.sources.raw import Source, read_table
from earshot.sources.tables import TableSpec
from earshot.sources.warehouse import Warehouse

TRAINING_TABLE = TableSpec("gold", "episode_training_set")
TRAINING_DAYS = 365

# New Year's Day, Independence Day and Christmas Day, as (month, day).
HOLIDAYS = ((1, 1), (7, 4), (12, 25))

# Label columns and the defaults used to fill missing values.
LABEL_DEFAULTS = {
    "downloads": 0,
    "completion_rate": 0.5,
    "engagement_score": 0.5,
    "rating": 0.5,
}

LOOKBACK_DAYS = (7, 14, 30, 90)
HISTORY_METRICS = {
    "downloads": "downloads",
    "completion": "completion_rate",
    "engagement": "engagement_score",
}

RELEASE_FEATURES = (
    "release_hour",
    "day_of_week",
    "day_of_month",
    "month_of_year",
    "quarter_of_year",
    "is_weekend",
    "is_holiday",
    "duration_minutes",
    "episode_number",
    "is_series_premiere",
)
TEXT_FEATURES = (
    "title_length",
    "title_word_count",
    "description_length",
    "description_word_count",
    "description_sentence_count",
    "has_question_in_title",
    "has_number_in_title",
    "title_sentiment",
    "description_sentiment",
)
HISTORY_FEATURES = tuple(
    f"{measure}_last_{days}d"
    for days in LOOKBACK_DAYS
    for measure in ("episodes", *(f"avg_{metric}" for metric in HISTORY_METRICS))
)
EPISODE_FEATURES = RELEASE_FEATURES + TEXT_FEATURES + HISTORY_FEATURES


def _release_features() -> dict[str, Column]:
    day = F.col("published_date")
    holidays = [100 * month + day_of_month for month, day_of_month in HOLIDAYS]
    episode_number = fill_null("episode_number", 1)
    return {
        "release_hour": fill_null(utc_hour("release_time"), 0) / 23,
        "day_of_week": F.weekday(day) / 6,
        "day_of_month": F.dayofmonth(day) / 31,
        "month_of_year": F.month(day) / 12,
        "quarter_of_year": (F.quarter(day) - 1) / 3,
        "is_weekend": is_weekend(day).cast("int"),
        "is_holiday": (100 * F.month(day) + F.dayofmonth(day))
        .isin(holidays)
        .cast("int"),
        "duration_minutes": fill_null(F.col("duration_seconds") / 60, 30.0),
        "episode_number": episode_number,
        "is_series_premiere": (episode_number == 1).cast("int"),
    }


def _text_features() -> dict[str, Column]:
    title = fill_null("title", "")
    description = fill_null("description", "")
    return {
        "title_length": F.length(title),
        "title_word_count": word_count(title),
        "description_length": F.length(description),
        "description_word_count": word_count(description),
        "description_sentence_count": F.regexp_count(description, F.lit(r"\.")) + 1,
        "has_question_in_title": title.contains("?").cast("int"),
        "has_number_in_title": title.rlike(r"\p{Nd}").cast("int"),
        "title_sentiment": lexicon_sentiment(F.lower(title)),
        "description_sentiment": lexicon_sentiment(F.lower(description)),
    }


def _read_episodes_with_text_features(spark: SparkSession, source: Source) -> DataFrame:
    """Read episodes and compute text features up front to avoid shuffling the raw text."""
    return read_table(spark, source, "rss_episodes").withColumns(_text_features())


def with_history(episodes: DataFrame) -> DataFrame:
    """Add rolling podcast metrics for the days before each release, or 0 if there is no history.

    Episodes are pre-aggregated by podcast and day, so window size is bounded by the lookback
    period regardless of how many episodes a podcast publishes.
    """
    metric_cols = HISTORY_METRICS.values()
    daily_totals = (
        episodes.dropna(subset=["feed_url", "published_date"])
        .groupBy("feed_url", "published_date")
        .agg(
            F.count("has_figures").alias("episodes"),
            *(F.sum(name).alias(f"sum_{name}") for name in metric_cols),
            *(F.count(name).alias(f"count_{name}") for name in metric_cols),
        )
    )
    podcast_window = Window.partitionBy("feed_url").orderBy(
        F.unix_date("published_date")
    )
    history_cols = []
    for days in LOOKBACK_DAYS:
        lookback = podcast_window.rangeBetween(-days, -1)
        history_cols.append(
            F.sum("episodes").over(lookback).alias(f"episodes_last_{days}d")
        )
        for metric, name in HISTORY_METRICS.items():
            total, count = (
                F.sum(f"{stat}_{name}").over(lookback) for stat in ("sum", "count")
            )
            history_cols.append(
                F.try_divide(total, count).alias(f"avg_{metric}_last_{days}d")
            )
    join_keys = ["feed_url", "published_date"]
    enriched = lookup(
        episodes,
        daily_totals.select(*join_keys, *history_cols),
        join_keys,
        spread_by=["episode_id"],
    )
    return enriched.fillna(0, list(HISTORY_FEATURES))


def read_training_set(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the past year's episodes with features and labels. Older ones only provide history."""
    performance = read_table(spark, source, "episode_performance")
    return (
        with_history(
            build_episode_metrics(
                _read_episodes_with_text_features(spark, source), performance
            )
        )
        .filter(F.col("published_date") >= run_date - timedelta(days=TRAINING_DAYS))
        .withColumns(_release_features())
        .fillna(LABEL_DEFAULTS)
        .select("episode_id", *EPISODE_FEATURES, *LABEL_DEFAULTS)
    )


def with_features(
    spark: SparkSession, source: Source, new_episodes: DataFrame
) -> DataFrame:
    """Add all features to new episodes, computing their history from the existing catalogue.

    New episodes have no performance metrics, so they do not contribute to each other's history.
    """
    history = bloom_semi_join(
        read_episode_metrics(spark, source), new_episodes.select("feed_url").distinct()
    )
    history = history.select(
        "feed_url", "published_date", "has_figures", *HISTORY_METRICS.values()
    )
    enriched = new_episodes.withColumns(_text_features()).drop("title", "description")
    combined = union_by_name([enriched.withColumn("is_new", F.lit(True)), history])
    return (
        with_history(combined)
        .filter("is_new")
        .select(*enriched.columns, *HISTORY_FEATURES)
        .withColumns(_release_features())
    )


def episode_text_features(spark: SparkSession, source: Source) -> DataFrame:
    """Compute length, punctuation and lexicon sentiment features from titles and descriptions."""
    return get_latest_episodes(_read_episodes_with_text_features(spark, source)).select(
        "episode_id", *TEXT_FEATURES
    )


def episode_history_features(spark: SparkSession, source: Source) -> DataFrame:
    """Compute podcast metrics over the 7, 14, 30 and 90 days before each episode's release."""
    return with_history(read_episode_metrics(spark, source)).select(
        "episode_id", *HISTORY_FEATURES
    )


def episode_training_set(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Write the forecast training table and return its release features and labels."""
    training_set = read_training_set(spark, source, run_date)
    published = Warehouse(spark, warehouse_dir).publish(TRAINING_TABLE, training_set)
    return published.select("episode_id", *RELEASE_FEATURES, *LABEL_DEFAULTS)
