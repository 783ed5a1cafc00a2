"""Pack documents into training sequences of several allowed lengths.

A document is split only if it exceeds the maximum sequence length. The pieces are hash-partitioned
into groups of bounded size, each with a representative length distribution, and every group is
packed with best-fit decreasing.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Mapping
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.numeric import integer_divide
from earshot.llm.corpus import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    explode_range,
    hash_bucket,
    materialize_to_storage,
    replicate_rows,
    word_count,
)
from earshot.operators.joins import lookup

# Training cost for each allowed sequence length: a fixed overhead, a linear per-token term and a
# quadratic attention term.
SEQUENCE_COSTS = {
    length: 128 + length + length**2 / 32768 for length in (512, 1024, 2048, 4096)
}

PIECES_PER_GROUP = 20_000


class PackingResult(NamedTuple):
    """The bin index and offset of each item, and the capacity of each bin."""

    bins: list[int]
    offsets: list[int]
    capacities: list[int]


def find_cheapest_packing(
    sizes: list[int], costs: Mapping[int, float]
) -> PackingResult:
    """Run best-fit decreasing with each capacity as the minimum and return the cheapest packing.

    The capacity that is cheapest when full is a poor choice if the items cannot fill it.
    """
    packings = (
        best_fit_decreasing(sizes, costs, min_capacity)
        for min_capacity in sorted(costs)
    )
    return min(packings, key=lambda packing: sum(map(costs.get, packing.capacities)))


def best_fit_decreasing(
    sizes: list[int], costs: Mapping[int, float], min_capacity: int = 0
) -> PackingResult:
    """Pack ``sizes``, given in descending order, opening bins of at least ``min_capacity``.

    Each item goes into the bin where it leaves the least free space. If none fits, a new bin is
    opened with the lowest cost per token, counting the item and the remaining items that could fit.
    Finally, each bin shrinks to the cheapest capacity that holds its contents.
    """
    ascending_sizes = sizes[::-1]
    prefix_sums = [0, *accumulate(ascending_sizes)]

    def estimate_token_cost(capacity: int, size: int, num_remaining: int) -> float:
        fill_tokens = prefix_sums[
            bisect_right(ascending_sizes, capacity - size, hi=num_remaining)
        ]
        return costs[capacity] / min(capacity, size + fill_tokens)

    capacities = sorted(costs)
    free_spaces = []
    bins_by_free_space = defaultdict(list)
    loads, bins, offsets = [], [], []
    for num_seen, size in enumerate(sizes, 1):
        if (best_fit_index := bisect_left(free_spaces, size)) < len(free_spaces):
            free_space = free_spaces[best_fit_index]
            bin_index = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_index]
        else:
            valid_capacities = capacities[
                bisect_left(capacities, max(size, min_capacity)) :
            ]
            free_space = min(
                valid_capacities,
                key=lambda cap: estimate_token_cost(cap, size, len(sizes) - num_seen),
            )
            bin_index = len(loads)
            loads.append(0)
        bins.append(bin_index)
        offsets.append(loads[bin_index])
        loads[bin_index] += size
        if not bins_by_free_space[free_space - size]:
            insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(bin_index)

    final_capacities = [
        min(capacities[bisect_left(capacities, load) :], key=costs.get)
        for load in loads
    ]
    return PackingResult(bins, offsets, final_capacities)


def pack_sequences(
    docs: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    size: Column | None = None,
    group_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Return one row per document piece, with its position in a packed sequence.

    A piece covers ``n_tokens`` tokens of ``doc_id`` beginning at ``start``. It is placed at
    ``offset`` in ``sequence_id``, whose length is ``capacity``, a key of ``costs``. ``size`` is a
    document's token count (default: word count). Every token is placed exactly once.

    Duplicate rows are all packed and numbered in ``copy``. A null or empty text yields one row with
    0 tokens and a null sequence. Pieces of equal length are ordered by id, so the result is
    deterministic. Other columns are ignored.
    """
    size = (
        word_count(F.col("text"))
        if size is None
        else F.greatest(size.cast("long"), F.lit(0))
    )
    doc_sizes = docs.select(F.col("doc_id").cast("long"), size.alias("size"))
    return _split_and_pack(doc_sizes, ["doc_id"], costs, group_pieces)


def pack_texts(
    docs: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    group_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Pack by word count like ``pack_sequences``, and include the ``text`` of each piece.

    Pieces keep their trailing whitespace, so concatenating them restores the document. A document
    with no words gets a null text. Different texts with the same id are packed separately.
    """
    text = F.make_valid_utf8(F.col("text").cast("string"))
    doc_key = [F.col("doc_id").cast("long"), F.xxhash64(text).alias("version")]
    doc_sizes = docs.select(*doc_key, word_count(text).alias("size"))
    placements = materialize_to_storage(
        _split_and_pack(doc_sizes, ["doc_id", "version"], costs, group_pieces), "places"
    )

    # Possessive quantifiers never backtrack, so stack usage does not grow with piece length.
    piece_pattern = rf"\G{WHITESPACE_PATTERN}*+(?:{WORD_PATTERN}+{WHITESPACE_PATTERN}*+){{1,{max(costs)}}}+"
    pieces = F.posexplode(F.regexp_extract_all(text, F.lit(piece_pattern), 0)).alias(
        "piece", "text"
    )
    piece_key = ["doc_id", "version", "start"]
    piece_texts = (
        docs.select(*doc_key, pieces)
        .withColumn("start", F.col("piece").cast("long") * max(costs))
        .drop("piece")
        .dropDuplicates(piece_key)
    )
    with_text = lookup(
        placements, piece_texts, piece_key, nulls_match=True, spread_by=["copy"]
    )
    return with_text.drop("version")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with ``capacity``, ``n_tokens`` and ``pieces`` sorted by offset.

    Pieces keep all their other columns, so a trainer can mask attention at their boundaries. Empty
    pieces belong to no sequence. The number of pieces in a sequence never exceeds its capacity.
    """
    other_columns = [
        name
        for name in pieces.columns
        if name not in ("sequence_id", "capacity", "offset")
    ]
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", *other_columns)))
    return (
        pieces.dropna(subset="sequence_id")
        .groupBy("sequence_id", "capacity")
        .agg(F.sum("n_tokens").alias("n_tokens"), sorted_pieces.alias("pieces"))
    )


def _split_and_pack(
    doc_sizes: DataFrame,
    doc_key: list[str],
    costs: Mapping[int, float],
    group_pieces: int,
) -> DataFrame:
    """Split documents into pieces and pack them, using only ``doc_key`` and the ``size`` column."""
    if not costs or min(costs) < 1:
        raise ValueError("give at least one sequence length, and only positive ones")
    max_length = max(costs)
    piece_key = [*doc_key, "copy", "start"]
    doc_counts = materialize_to_storage(
        doc_sizes.groupBy(*doc_key, "size").agg(F.count("*").alias("n")), "sizes"
    )
    pieces_per_doc = F.greatest(
        integer_divide(F.col("size") + max_length - 1, max_length), F.lit(1)
    )
    num_groups = math.ceil(
        (doc_counts.agg(F.sum(pieces_per_doc * F.col("n"))).first()[0] or 1)
        / group_pieces
    )

    pieces = (
        replicate_rows(doc_counts, F.col("n"))
        .withColumn("piece", explode_range(pieces_per_doc))
        .withColumn("start", F.col("piece") * max_length)
        .withColumn(
            "n_tokens", F.least(F.col("size") - F.col("start"), F.lit(max_length))
        )
        .select(*piece_key, "n_tokens")
        .withColumn("group", hash_bucket([*piece_key, "n_tokens"], num_groups))
    )

    def pack_group(group: pa.Table) -> pa.Table:
        tie_breakers = [(name, "ascending") for name in piece_key]
        group = group.sort_by([("n_tokens", "descending"), *tie_breakers])
        sizes = group["n_tokens"].to_numpy()
        packing = find_cheapest_packing(sizes[sizes > 0].tolist(), costs)
        bins, offsets, capacities = (np.array(field, np.int64) for field in packing)
        placements = {
            "sequence_id": bins * num_groups + group["group"][0].as_py(),
            "capacity": capacities[bins],
            "offset": offsets,
        }
        null_padding = pa.nulls(len(sizes) - len(bins), pa.int64())
        for name, values in placements.items():
            group = group.append_column(
                name, pa.concat_arrays([pa.array(values), null_padding])
            )
        return group.drop_columns("group")

    columns = (*piece_key, "n_tokens", "sequence_id", "capacity", "offset")
    return pieces.groupBy("group").applyInArrow(
        pack_group, ", ".join(f"{c} long" for c in columns)
    )
