"""Catalogue reports on podcasts, episodes and performance metrics from the hosting service."""

from datetime import UTC, date, datetime, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.defaults import RUN_DATE
from earshot.functions.numeric import fill_null, integer_divide
from earshot.operators.joins import lookup
from earshot.operators.merge import refresh_rollup
from earshot.operators.ordered import with_global_row_number
from earshot.operators.ranking import top_n_rows
from earshot.plans.current import get_latest_episodes, get_latest_polls
from earshot.plans.warehouse.backfill import loaded_before
from earshot.plans.warehouse.dimensions import read_podcasts
from earshot.sources.raw import Source, read_table
from earshot.sources.tables import TableSpec
from earshot.sources.warehouse import Warehouse

MONTHLY_ROLLUP = TableSpec(
    "gold", "podcast_monthly_rollup", "month_start", ("podcast_id",)
)
MONTHLY_ROLLUP_FIRST_BUILD = datetime(2025, 6, 1, tzinfo=UTC)

LISTED_TITLE_LENGTH = 100

# Download heuristic: each feature scales the base by min(value, cap) / typical.
BASE_DOWNLOADS = 10_000
TYPICAL_AND_CAP = {"title": (50, 75), "description": (200, 260), "minutes": (60, 72)}

# Maps each feature to a threshold and the recommendation for episodes below it.
ADVICE = {
    "title": (30, "Consider a more descriptive title"),
    "description": (100, "Add more detailed description"),
    "minutes": (20, "Consider longer episode format"),
}


def build_episode_metrics(snapshots: DataFrame, performance: DataFrame) -> DataFrame:
    """Join latest episode snapshots to lifetime metrics; ``has_figures`` is null if unmatched."""
    metrics = performance.withColumn("has_figures", F.lit(True))
    return get_latest_episodes(snapshots).join(metrics, "episode_id", "left")


def _read_episode_snapshots(spark: SparkSession, source: Source) -> DataFrame:
    """Read episode snapshots, precomputing ``description_length`` to avoid shuffling long text."""
    snapshots = read_table(spark, source, "rss_episodes")
    return snapshots.withColumn("description_length", F.length("description"))


def read_episode_metrics(spark: SparkSession, source: Source) -> DataFrame:
    performance = read_table(spark, source, "episode_performance")
    return build_episode_metrics(_read_episode_snapshots(spark, source), performance)


def _published_in_last(days: int, run_date: date) -> Column:
    return F.col("published_date") >= run_date - timedelta(days=days)


def catalog_top_podcasts(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    podcast_id: str | None = None,
    published_from: date | None = None,
    published_to: date | None = None,
    size: int = 100,
) -> DataFrame:
    """Rank podcasts by downloads, optionally filtered by podcast ID or publication date range."""
    episodes = read_episode_metrics(spark, source).filter(F.col("feed_url").isNotNull())
    if podcast_id is not None:
        episodes = episodes.filter(F.md5("feed_url") == podcast_id)
    if published_from is not None:
        episodes = episodes.filter(F.col("published_date") >= published_from)
    if published_to is not None:
        episodes = episodes.filter(F.col("published_date") <= published_to)

    measures = {
        "total_episodes": F.count("*"),
        "total_downloads": F.sum("downloads"),
        "avg_rating": F.avg("rating"),
        "avg_completion_rate": F.avg("completion_rate"),
        "total_listening_hours": F.sum("listening_hours"),
        "latest_episode_date": F.max("published_date"),
        "episodes_last_30_days": F.count_if(_published_in_last(30, run_date)),
    }
    podcasts = (
        episodes.groupBy("feed_url")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .join(
            get_latest_polls(read_table(spark, source, "rss_feeds")), "feed_url", "left"
        )
        .select(F.md5("feed_url").alias("podcast_id"), "title", *measures)
    )
    return top_n_rows(podcasts, [F.desc("total_downloads"), "podcast_id"], size)


def category_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate counts, download statistics, rating and publication date range per category."""
    episodes = read_episode_metrics(spark, source).withColumn(
        "podcast_id", F.md5("feed_url")
    )
    categories = read_podcasts(spark, source).select("podcast_id", "category")
    return (
        lookup(episodes, categories, ["podcast_id"], "inner", spread_by=["episode_id"])
        .groupBy("category")
        .agg(
            F.count_distinct("podcast_id").alias("podcast_count"),
            F.count("*").alias("episode_count"),
            F.avg("downloads").alias("avg_downloads"),
            F.stddev_samp("downloads").alias("downloads_stddev"),
            F.avg("rating").alias("avg_rating"),
            F.min("published_date").alias("first_published"),
            F.max("published_date").alias("last_published"),
        )
    )


def refresh_monthly_rollup(
    warehouse: Warehouse,
    snapshots: DataFrame,
    performance: DataFrame,
    rebuild: bool = False,
) -> None:
    """Recompute the old and new month partitions of episodes ingested since the last refresh."""
    month = F.trunc("published_date", "month")

    def aggregate_monthly(episode_versions: DataFrame) -> DataFrame:
        return (
            build_episode_metrics(episode_versions, performance)
            .groupBy(F.md5("feed_url").alias("podcast_id"), month.alias("month_start"))
            .agg(
                F.count("*").alias("episode_count"),
                F.sum("downloads").alias("total_downloads"),
                F.avg("rating").alias("avg_rating"),
                F.avg(F.col("duration_seconds") / 60).alias("avg_duration"),
            )
        )

    table = warehouse.table(MONTHLY_ROLLUP)
    refresh_rollup(
        table,
        snapshots,
        "episode_id",
        month,
        "ingestion_timestamp",
        aggregate_monthly,
        rebuild,
    )


def podcast_monthly_rollup(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str | None = None,
    *,
    first_build: datetime = MONTHLY_ROLLUP_FIRST_BUILD,
    rebuild: bool = False,
) -> DataFrame:
    """Incrementally refresh monthly episode count, downloads, rating and duration per podcast.

    A missing table is initialised from snapshots loaded before ``first_build``. Performance
    metrics have no ingestion timestamp, so pass ``rebuild=True`` after reloading them.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    snapshots = read_table(spark, source, "rss_episodes")
    performance = read_table(spark, source, "episode_performance")
    if not warehouse.table(MONTHLY_ROLLUP).exists():
        refresh_monthly_rollup(
            warehouse, loaded_before(snapshots, first_build), performance
        )
    refresh_monthly_rollup(warehouse, snapshots, performance, rebuild)
    return warehouse.register(MONTHLY_ROLLUP)


def episode_title_search(
    spark: SparkSession,
    source: Source,
    *,
    term: str = "AI",
    days: int = 30,
    run_date: date = RUN_DATE,
    size: int = 100,
) -> DataFrame:
    """Return recent episodes whose title contains ``term`` (case-sensitive), newest first."""
    matches = (
        read_episode_metrics(spark, source)
        .filter(_published_in_last(days, run_date) & F.col("title").contains(term))
        .select("episode_id", "title", "downloads", "published_date")
    )
    return top_n_rows(matches, [F.desc("published_date"), "episode_id"], size)


def podcast_directory(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    recent_days: int = 30,
    page_size: int = 20,
    page: int | None = None,
) -> DataFrame:
    """Return a paginated list of podcasts by episode count, with recent publishing activity."""
    recent_date = F.when(
        _published_in_last(recent_days, run_date), F.col("published_date")
    )
    activity = (
        get_latest_episodes(_read_episode_snapshots(spark, source))
        .groupBy("feed_url")
        .agg(
            F.count("*").alias("episode_count"),
            F.avg("description_length").alias("avg_description_length"),
            F.count(recent_date).alias("recent_episodes"),
            F.min(recent_date).alias("first_recent_date"),
            F.max(recent_date).alias("latest_recent_date"),
        )
    )
    podcasts = (
        get_latest_polls(read_table(spark, source, "rss_feeds"))
        .select("feed_url", F.substring("title", 1, LISTED_TITLE_LENGTH).alias("title"))
        .join(activity, "feed_url", "left")
        .fillna(0, ["episode_count", "recent_episodes"])
    )
    page_number = integer_divide(F.col("list_position") - 1, page_size) + 1
    directory = with_global_row_number(
        podcasts, [F.desc("episode_count"), "feed_url"], "list_position"
    ).select("list_position", page_number.alias("page_number"), *podcasts.columns)
    return directory if page is None else directory.filter(F.col("page_number") == page)


def recent_publishing(
    spark: SparkSession,
    source: Source,
    *,
    days: int = 30,
    run_date: date = RUN_DATE,
    feed_url: str | None = None,
) -> DataFrame:
    """Aggregate metrics for recent episodes per podcast, optionally filtered by ``feed_url``."""
    episodes = read_episode_metrics(spark, source).filter(
        _published_in_last(days, run_date)
    )
    if feed_url is not None:
        episodes = episodes.filter(F.col("feed_url") == feed_url)
    return (
        episodes.filter(F.col("feed_url").isNotNull())
        .groupBy("feed_url")
        .agg(
            F.count("*").alias("episode_count"),
            F.avg("description_length").alias("avg_description_length"),
            F.min("published_date").alias("first_episode"),
            F.max("published_date").alias("latest_episode"),
            F.sum("downloads").alias("total_downloads"),
            F.avg("rating").alias("avg_rating"),
        )
    )


def download_estimates(
    spark: SparkSession, source: Source, *, host_popularity: float = 0.5
) -> DataFrame:
    """Estimate episode downloads from title, description and duration, and add recommendations.

    Uses integer arithmetic to avoid off-by-one errors from floating-point truncation.
    """
    features = {
        "title": fill_null(F.length("title"), 0),
        "description": fill_null("description_length", 0),
        "minutes": integer_divide(F.greatest("duration_seconds", F.lit(0)), 60),
    }
    scale = BASE_DOWNLOADS * Fraction(host_popularity).limit_denominator(1_000_000)
    feature_product = F.lit(1).cast("bigint")
    for name, (typical, cap) in TYPICAL_AND_CAP.items():
        scale /= typical
        feature_product *= F.least(features[name], F.lit(cap))
    downloads = integer_divide(feature_product * scale.numerator, scale.denominator)
    recommendations = (
        F.when(features[name] < threshold, text)
        for name, (threshold, text) in ADVICE.items()
    )
    return get_latest_episodes(_read_episode_snapshots(spark, source)).select(
        "episode_id",
        downloads.alias("predicted_downloads"),
        integer_divide(downloads * 7, 10).alias("downloads_lower"),
        integer_divide(downloads * 13, 10).alias("downloads_upper"),
        F.lit(min(0.95, 0.6 + 0.4 * host_popularity)).alias("success_probability"),
        F.array_compact(F.array(*recommendations)).alias("recommendations"),
    )
