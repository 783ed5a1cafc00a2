"""Feature scaling and deterministic partitioning for model training."""

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 42

SINGLE_PARTITION_ROWS = 10_000
MAX_ROWS_PER_PARTITION = 250_000

# A standard deviation this small relative to the mean is floating-point error in a constant column.
ZERO_VARIANCE_TOLERANCE = 1e-12

# Maps each column name to its (mean, population standard deviation).
Scales = dict[str, tuple[float, float]]


def fit_scales(df: DataFrame, columns: Sequence[str]) -> Scales:
    if df.isEmpty():
        return dict.fromkeys(columns, (0.0, 0.0))
    vector = array_to_vector(F.array(*columns).cast("array<double>"))
    summary = Summarizer.metrics("count", "mean", "variance").summary(vector)
    row_count, means, sample_variances = df.agg(summary).first()[0]

    def compute_scale(mean: float, sample_variance: float) -> tuple[float, float]:
        stddev = math.sqrt(sample_variance * (row_count - 1) / row_count)
        return mean, 0.0 if stddev <= ZERO_VARIANCE_TOLERANCE * abs(mean) else stddev

    return dict(
        zip(
            columns,
            map(compute_scale, means.tolist(), sample_variances.tolist()),
            strict=True,
        )
    )


def standardise_columns(scales: Scales) -> dict[str, Column]:
    """Return a z-score expression for each column, or 0 for constant columns."""
    return {
        name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in scales.items()
    }


def num_training_partitions(row_count: int) -> int:
    """Return a partition count that grows with the square root of ``row_count``."""
    return max(1, math.ceil(math.sqrt(row_count / SINGLE_PARTITION_ROWS)))


def repartition_for_training(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition and sort within partitions by ``keys``, which must uniquely identify each row.

    Seeded algorithms sample per partition, so the partitioning must depend only on the data for
    training to be reproducible across clusters.
    """
    num_partitions = max(
        num_training_partitions(row_count),
        math.ceil(row_count / MAX_ROWS_PER_PARTITION),
    )
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
