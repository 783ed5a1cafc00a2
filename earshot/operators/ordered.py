"""Running totals, row numbers and exact percentiles without sorting a group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.numeric import integer_divide
from earshot.operators.joins import null_safe_join, with_size_stats
from earshot.operators.ranking import Order
from earshot.session import materialize


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    weight: Column,
    bounds: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of ``weight`` per key, and ``key_total``.

    Rows are split into range partitions of similar size, so a large group spans many of them. Each
    partition computes a local running sum, offset by the totals of the preceding partitions.
    ``order`` must not have ties within a key.

    ``bounds`` keeps only the rows that overlap an interval of cumulative weight, given as inclusive
    1-based positions in terms of ``key_total``. Partitions outside it are pruned before sorting.
    """

    def overlaps_bounds(start: Column, end: Column) -> Column:
        return (end >= bounds[0]) & (start < bounds[1]) if bounds else F.lit(True)

    # Range boundaries are sampled, so materialize to give both reads the same partitioning.
    partitioned = df.repartitionByRange(*keys, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    materialized = materialize(partitioned, "ranges")

    key_window = Window.partitionBy(*keys)
    range_totals = materialized.groupBy(*keys, "_range").agg(
        F.sum(weight).alias("_total")
    )
    offsets = range_totals.select(
        *keys,
        "_range",
        "_total",
        (F.sum("_total").over(key_window.orderBy("_range")) - F.col("_total")).alias(
            "_offset"
        ),
        F.sum("_total").over(key_window).alias("key_total"),
    ).filter(overlaps_bounds(F.col("_offset"), F.col("_offset") + F.col("_total")))

    running_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        null_safe_join(
            materialized, with_size_stats(offsets), [*keys, "_range"], "inner"
        )
        .withColumn(
            "running_total", F.col("_offset") + F.sum(weight).over(running_window)
        )
        .filter(
            overlaps_bounds(F.col("running_total") - weight, F.col("running_total"))
        )
        .drop("_range", "_offset", "_total")
    )


def with_global_row_number(
    df: DataFrame, order: Order, output_column: str
) -> DataFrame:
    """Add a consecutive, 1-based row number across all rows, sorted by ``order``."""
    numbered = with_running_totals(df, [], order, F.lit(1))
    return numbered.select(F.col("running_total").alias(output_column), *df.columns)


def exact_percentile(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    percent: int,
    output_column: str,
    interpolate: bool = True,
) -> DataFrame:
    """Compute the exact percentile of ``column`` for each key with non-null values.

    For n sorted values, the result is interpolated at 0-based index ``percent * (n - 1) / 100``.
    Without ``interpolate``, it is the value at ``percent * n / 100``, rounded down.
    Spark's built-in ``percentile`` collects a key's values in one buffer; this counts each distinct
    value first and locates the percentile by cumulative count.
    """
    last_index = F.col("key_total") - 1
    scaled_index = percent * (last_index if interpolate else F.col("key_total"))
    lower_index = F.least(integer_divide(scaled_index, 100), last_index)
    fraction = scaled_index % 100 / 100 if interpolate else F.lit(0.0)

    counts = df.filter(F.col(column).isNotNull()).groupBy(*keys, column).count()
    neighbours = with_running_totals(
        counts, keys, [column], F.col("count"), (lower_index + 1, lower_index + 2)
    )
    value = F.min(column) + (F.max(column) - F.min(column)) * F.max(fraction)
    return neighbours.groupBy(*keys).agg(value.alias(output_column))
