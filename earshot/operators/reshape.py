"""Union and unpivot helpers."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_summaries(summaries: Iterable[DataFrame]) -> DataFrame:
    """Combine the columns of several single-row summaries into one row."""
    combined = union_by_name(summaries)
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))


def unpivot_dimensions(
    df: DataFrame, dimensions: list[str], measures: list[str]
) -> DataFrame:
    """Unpivot ``dimensions``, repeating ``measures`` for each, so one scan feeds all breakdowns.

    Output rows are labelled by ``dimension`` (the source column name) and ``dimension_value``.
    """
    return df.unpivot(measures, dimensions, "dimension", "dimension_value")
