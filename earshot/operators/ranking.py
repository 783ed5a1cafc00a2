"""Global and per-key top-N selection, and deduplication."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.operators.joins import split_by_bloom_filter
from earshot.session import materialize
from earshot.sizing import fits_broadcast, shuffle_partitions

Order = Sequence[Column | str]

# The default of spark.sql.optimizer.windowGroupLimitThreshold.
LARGE_TOP_N_THRESHOLD = 1000


def top_n_per_key(
    df: DataFrame, keys: Sequence[Column | str], order: Order, n: int
) -> DataFrame:
    """Return the top ``n`` rows per key with a 1-based ``rank``.

    Spark plans a filter on ``row_number`` as a partial window group limit: each input partition
    keeps only its top ``n`` rows per key before the shuffle, so no task receives all rows of a hot
    key. This only applies to small ``n``; for large ``n``, rows are first limited per salted key.
    """
    if n >= LARGE_TOP_N_THRESHOLD:
        salt = F.pmod(F.hash(*df.columns), F.lit(shuffle_partitions(df.sparkSession)))
        df = _rank_and_limit(df, [*keys, salt], order, n)
    return _rank_and_limit(df, keys, order, n)


def _rank_and_limit(
    df: DataFrame, keys: Sequence[Column | str], order: Order, n: int
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[Column | str], order: Order
) -> DataFrame:
    """Return the first row per key according to ``order``."""
    return top_n_per_key(df, keys, order, 1).drop("rank")


def deduplicate_mostly_unique(
    df: DataFrame,
    key: str,
    deduplicate: Callable[[DataFrame], DataFrame],
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Keep one row per key, like ``deduplicate(df)`` but optimized for rare duplicates.

    Only key hashes are shuffled to detect duplicates, so nearly all unique rows avoid the shuffle.
    Pass ``keys_df`` to detect duplicates from a cheaper DataFrame that has every row's key.
    """
    if fits_broadcast(df):
        return deduplicate(df)
    key_hash = F.xxhash64(key).alias("_hash")
    hashed = df.select("*", key_hash)
    duplicate_hashes = (
        (keys_df or df)
        .groupBy(key_hash)
        .count()
        .filter(F.col("count") > 1)
        .select("_hash")
    )
    possible_duplicates, unique_rows = split_by_bloom_filter(
        hashed, materialize(duplicate_hashes, "repeats")
    )
    return unique_rows.drop("_hash").unionByName(
        deduplicate(possible_duplicates.drop("_hash"))
    )


def top_n_rows(df: DataFrame, order: Order, n: int) -> DataFrame:
    """Return the global top ``n`` rows with a leading ``rank`` column, computed after the limit."""
    rank = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).select(rank.alias("rank"), "*")
