"""Repartitioning before writes, to produce well-sized files that are efficient to scan."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.sizing import estimate_input_bytes, repartition_small_input

SMALL_LOAD_BYTES = 16 << 20
LARGE_LOAD_BYTES = 8 << 30


def repartition_by_day(
    rows: DataFrame, day: str, cluster_cols: Sequence[str]
) -> DataFrame:
    """Repartition ``rows`` for a write partitioned by ``day`` and sorted by ``cluster_cols``."""
    size = estimate_input_bytes(rows)
    if size <= SMALL_LOAD_BYTES:
        # Rebalancing would coalesce all date partitions into a single task.
        return repartition_small_input(rows, day)
    if cluster_cols and LARGE_LOAD_BYTES < size < math.inf:
        # Each day spans many files. A separate key range per file enables data skipping on lookups,
        # and the row hash lets a hot key span as many files as it needs.
        return rows.repartitionByRange(day, *cluster_cols, F.xxhash64(*rows.columns))
    if not cluster_cols and size == math.inf:
        # A micro-batch covers only a few days, and its files are compacted later.
        return rows
    # A small date partition gets one file, while a large one is split across many tasks.
    return rows.hint("rebalance", day)
