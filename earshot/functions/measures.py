"""Aggregate expressions shared across reports."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def avg_min_max(column: str, metric: str) -> list[Column]:
    """Return the aggregates ``avg_<metric>``, ``min_<metric>`` and ``max_<metric>``."""
    return [
        F.avg(column).alias(f"avg_{metric}"),
        F.min(column).alias(f"min_{metric}"),
        F.max(column).alias(f"max_{metric}"),
    ]


def summary_stats(column: str, metric: str) -> list[Column]:
    """Return the mean, min and max, plus the sample standard deviation as ``<metric>_stddev``."""
    return [
        *avg_min_max(column, metric),
        F.stddev_samp(column).alias(f"{metric}_stddev"),
    ]


def row_count(df: DataFrame) -> Column:
    """Return the row count of ``df`` as a scalar subquery, for computing shares of a total."""
    return df.agg(F.count("*")).scalar()


def row_hash() -> Column:
    """Hash all columns of a row, regardless of their data types."""
    row_json = F.to_json(
        F.struct("*"), {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"}
    )
    return F.xxhash64(row_json)


def checksum_aggregates(hashes: Column) -> list[Column]:
    """Return the row count as ``rows`` and the exact sum of the hashes as ``total``."""
    return [
        F.count("*").alias("rows"),
        F.sum(hashes.cast("decimal(38, 0)")).alias("total"),
    ]


def daily_checksums(df: DataFrame, day: Column) -> dict[date | None, tuple]:
    """Return an order-independent (row count, hash sum) checksum per day, counting duplicates."""
    return {
        row[0]: row[1:]
        for row in df.groupBy(day).agg(*checksum_aggregates(row_hash())).collect()
    }
