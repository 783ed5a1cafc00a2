"""Freshness and completeness profiling for the raw tables."""

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.defaults import AS_OF
from earshot.functions.numeric import first_match, fill_null
from earshot.functions.utc import SECONDS_PER_HOUR, timestamp_literal, seconds_between
from earshot.operators.reshape import union_by_name
from earshot.sources.raw import Source, read_table

FRESHNESS_CHECK_TIME = AS_OF + timedelta(hours=6)


class FreshnessRule(NamedTuple):
    time_column: str
    warn_after_hours: float = 6
    error_after_hours: float = 12


FRESHNESS = {
    "rss_feeds": FreshnessRule("ingestion_timestamp"),
    "rss_episodes": FreshnessRule("ingestion_timestamp"),
    "listening_events": FreshnessRule("ingestion_timestamp"),
    "social_mentions": FreshnessRule("mention_timestamp"),
    "api_requests": FreshnessRule(
        "requested_at", warn_after_hours=1, error_after_hours=6
    ),
}

PROFILED_TABLES = ("rss_feeds", "rss_episodes", "listening_events", "social_mentions")


def profile_time_range(df: DataFrame, table_name: str, time_column: str) -> DataFrame:
    """Return a single row with the table's row count and its earliest and latest timestamps."""
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.min(time_column).alias("earliest_record"),
        F.max(time_column).alias("latest_record"),
    )


def source_freshness(
    spark: SparkSession, source: Source, *, checked_at: datetime = FRESHNESS_CHECK_TIME
) -> DataFrame:
    """Report each raw table's row count, time range and freshness status."""
    age_hours = (
        seconds_between("latest_record", timestamp_literal(checked_at))
        / SECONDS_PER_HOUR
    )

    def check_freshness(name: str, rule: FreshnessRule) -> DataFrame:
        cases = [
            (age_hours <= rule.warn_after_hours, "pass"),
            (age_hours <= rule.error_after_hours, "warn"),
        ]
        time_range = profile_time_range(
            read_table(spark, source, name), name, rule.time_column
        )
        return time_range.withColumns(
            {"age_hours": age_hours, "status": first_match(cases, "error")}
        )

    return union_by_name(
        check_freshness(name, rule) for name, rule in FRESHNESS.items()
    )


def column_null_profile(
    spark: SparkSession,
    source: Source,
    *,
    max_null_share: float = 0.05,
    min_rows: int = 100
) -> DataFrame:
    """Check each bronze column's null rate and each table's row count, in one scan per table."""

    def count_nulls(name: str) -> DataFrame:
        df = read_table(spark, source, name)
        column_stats = (
            F.struct(
                F.lit(column).alias("column_name"),
                F.count("*").alias("row_count"),
                (F.count("*") - F.count(column)).alias("null_count"),
            )
            for column in df.columns
        )
        profile = df.agg(F.array(*column_stats).alias("columns"))
        return profile.select(F.lit(name).alias("table_name"), F.inline("columns"))

    null_share = fill_null(F.try_divide("null_count", "row_count"), 0.0)
    return union_by_name(map(count_nulls, PROFILED_TABLES)).withColumns(
        {
            "null_share": null_share,
            "nulls_ok": null_share <= max_null_share,
            "size_ok": F.col("row_count") >= min_rows,
        }
    )
