"""Implicit podcast ratings derived from the completion percentage of listening events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.keys import in_holdout
from earshot.plans.tenancy import filter_by_tenant
from earshot.sources.raw import Source, read_table

LIKE_THRESHOLD = 0.5


def read_listens(
    spark: SparkSession, source: Source, tenant: str | None = None
) -> DataFrame:
    """Read events with a podcast id and positive completion, scaled to a 0-1 ``rating``."""
    events = filter_by_tenant(read_table(spark, source, "listening_events"), tenant)
    listens = events.filter(
        F.col("podcast_id").isNotNull() & (F.col("completion_percentage") > 0)
    )
    return listens.withColumn(
        "rating", F.least("completion_percentage", F.lit(100.0)) / 100
    )


def listener_ratings(
    spark: SparkSession, source: Source, *, tenant: str | None = None
) -> DataFrame:
    """Compute each user-podcast pair's rating as its mean completion rate."""
    listens = read_listens(spark, source, tenant)
    return listens.groupBy("user_id", "podcast_id").agg(F.avg("rating").alias("rating"))


def split_ratings(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a deterministic 80/20 train/holdout split by user-podcast pair."""
    is_holdout = in_holdout(F.md5(F.concat_ws("-", "user_id", "podcast_id")))
    return ratings.filter(~is_holdout), ratings.filter(is_holdout)
