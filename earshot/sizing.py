"""Input size estimates for join and partitioning decisions. No Spark job is triggered."""

import math
import re
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Plan leaves for files and literal rows. Micro-batches are excluded because they may flush any
# amount of state.
MEASURABLE_INPUTS = {"LogicalRelation", "LocalRelation", "Range"}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Parquet expands about 6x when decoded, so this keeps each task's sort well under 1 GB.
INPUT_BYTES_PER_PARTITION = 128 << 20
MAX_SHUFFLE_PARTITIONS = 200_000

_auto_sizing_enabled: ContextVar[bool] = ContextVar("is_sizing", default=False)


def estimate_input_bytes(df: DataFrame) -> float:
    """Estimate the total input size of ``df`` in bytes; return infinity if it is unknown."""
    java_leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    leaves = [java_leaves.apply(i) for i in range(java_leaves.size())]
    if any(leaf.nodeName() not in MEASURABLE_INPUTS for leaf in leaves):
        return math.inf
    return sum(int(leaf.stats().sizeInBytes()) for leaf in leaves)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the entire input of ``df`` is within the broadcast join threshold."""
    return estimate_input_bytes(df) <= _get_conf_bytes(
        df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return int(
        spark.conf.get(INITIAL_PARTITIONS, None) or spark.conf.get(SHUFFLE_PARTITIONS)
    )


@contextmanager
def auto_size_shuffles(spark: SparkSession) -> Iterator[None]:
    """Scale the initial shuffle partition count to the largest table read within this context.

    AQE coalesces small partitions, but never increases an aggregation's initial partition count.
    The session's original setting is restored on exit.
    """
    original_value = spark.conf.get(INITIAL_PARTITIONS, None)
    token = _auto_sizing_enabled.set(True)
    try:
        yield
    finally:
        _auto_sizing_enabled.reset(token)
        spark.conf.unset(INITIAL_PARTITIONS)
        if original_value:
            spark.conf.set(INITIAL_PARTITIONS, original_value)


def register_shuffle_input(df: DataFrame) -> DataFrame:
    """Register ``df`` as an input for ``auto_size_shuffles``. No-op outside that context."""
    spark = df.sparkSession
    if _auto_sizing_enabled.get():
        size = estimate_input_bytes(df)
        if shuffle_partitions(spark) * INPUT_BYTES_PER_PARTITION < size < math.inf:
            num_partitions = min(
                math.ceil(size / INPUT_BYTES_PER_PARTITION), MAX_SHUFFLE_PARTITIONS
            )
            spark.conf.set(
                INITIAL_PARTITIONS, max(num_partitions, shuffle_partitions(spark))
            )
    return df


def repartition_small_input(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input before costly per-row work. Large ones already have many splits."""
    spark = df.sparkSession
    if estimate_input_bytes(df) > _get_conf_bytes(
        spark, "spark.sql.files.maxPartitionBytes"
    ):
        return df
    return df.repartition(spark.sparkContext.defaultParallelism, *keys)


def _get_conf_bytes(spark: SparkSession, key: str) -> int:
    number, unit = re.match(
        r"\s*(-?\d+)\s*([kmgtp]?)", spark.conf.get(key).lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit)
