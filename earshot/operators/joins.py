"""Skew-tolerant many-to-one joins."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.session import materialize
from earshot.sizing import fits_broadcast, shuffle_partitions

# A key is hot if it accounts for at least this fraction of sampled rows and appears often enough
# to rule out sampling noise. There are at most 1 / HOT_KEY_THRESHOLD hot keys.
HOT_KEY_THRESHOLD = 0.02
MIN_HOT_KEY_SAMPLES = 10
SAMPLE_FRACTION = 0.01
SALTS_PER_PARTITION = 8

# Bloom filter size in 64-bit words. Sized for about 20 million keys; never exceeds 100 MB.
BLOOM_FILTER_WORDS = 1 << 21


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join using null-safe equality, keeping the key columns from ``left``."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def apply_bloom_filter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows whose key is in ``keys``, plus some false positives, without shuffling ``df``.

    The keys are broadcast as a Bloom filter of bounded size. The false positive rate grows with
    the number of keys, but there are no false negatives. Key columns must have the same names and
    types on both sides.
    """
    return split_by_bloom_filter(df, keys)[0]


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into Bloom filter matches and non-matches. Rows sharing a key stay together."""
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.shiftrightunsigned(key_hash, 12) % BLOOM_FILTER_WORDS
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    first_bit, second_bit = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return tuple(
        df.join(F.broadcast(bloom_filter), might_contain, how)
        for how in ("left_semi", "left_anti")
    )


def bloom_semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys`` exactly, prefiltering so few non-matching rows are shuffled."""
    return apply_bloom_filter(df, keys).join(keys, keys.columns, "left_semi")


def with_size_stats(dimension: DataFrame) -> DataFrame:
    """Materialize ``dimension`` if needed so Spark plans joins with accurate size statistics.

    Spark overestimates a small result derived from a large table until it is computed, by which
    time the other side is already shuffling. Materializing it first allows a broadcast if it fits.
    """
    return (
        dimension if fits_broadcast(dimension) else materialize(dimension, "dimension")
    )


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    spread_by: Sequence[str] | None = None,
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` that has one row per join key.

    No broadcast is forced, since dimensions grow with the data; Spark broadcasts those that are
    small enough. Otherwise hot keys are salted by a hash of ``spread_by`` (all columns by default),
    with salt counts proportional to each key's fraction of the rows. Pass ``traffic`` to detect hot
    keys from a cheaper DataFrame with a key distribution similar to that of ``facts``.

    Adaptive query execution (AQE) handles any remaining skew, but only when both sides come
    directly from a shuffle, which a dimension already grouped by the join keys would skip.
    Null-safe equality partitions differently from a groupBy, so it preserves that shuffle.
    """
    if not nulls_match:
        dimension = dimension.dropna(subset=list(keys))
    traffic = facts if traffic is None else traffic
    hot_keys = (
        {} if fits_broadcast(dimension) else estimate_hot_key_fractions(traffic, keys)
    )
    if hot_keys:
        total_salts = SALTS_PER_PARTITION * shuffle_partitions(facts.sparkSession)
        salt_map_args = [
            x
            for key, fraction in hot_keys.items()
            for x in (key, math.ceil(fraction * total_salts))
        ]
        num_salts = F.coalesce(
            F.create_map(*map(F.lit, salt_map_args))[F.xxhash64(*keys)], F.lit(1)
        )
        facts = facts.withColumn(
            "_salt", F.pmod(F.hash(*(spread_by or facts.columns)), num_salts)
        )
        dimension = dimension.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        keys = [*keys, "_salt"]
    return null_safe_join(facts, dimension, keys, how).drop("_salt")


def estimate_hot_key_fractions(df: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Map each hot key's hash to its estimated row fraction. Errors only affect performance."""
    sample = df.select(F.xxhash64(*keys).alias("key")).sample(SAMPLE_FRACTION, seed=0)
    sorted_counts = sample.rollup("key").count().orderBy(F.desc("count"), "key")
    counts = dict(sorted_counts.limit(1 + int(1 / HOT_KEY_THRESHOLD)).collect())
    total = counts.pop(None, 0)
    min_count = max(HOT_KEY_THRESHOLD * total, MIN_HOT_KEY_SAMPLES)
    return {key: count / total for key, count in counts.items() if count >= min_count}
