"""Exact top-k search by inner product.

Queries are hash-partitioned into blocks and candidates into shards, both of bounded size. Each
block-shard pair forms a tile, which is scored with a matrix product and reduced to the top k per
query. Each query's partial results are then combined by tree aggregation. Neither side is
broadcast or collected.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from earshot.llm.arrays import offsets, segment_ids, concat_ranges, run_bounds
from earshot.llm.corpus import explode_range, hash_bucket

MAX_SCORES_PER_BATCH = 1 << 21
LONG_MAX = 2**63 - 1


def is_finite(vector: Column) -> Column:
    """Return true if the vector is non-null and all its components are finite numbers."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf), F.lit(False)
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    exclude_self: bool = True,
    tile_values: int = 1 << 19,
    fan_in: int = 32,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as query_id, rank, vec_id and score.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Ties go to the smaller
    vec_id. Integer vectors get exact long scores, clamped to the long range; others get doubles.
    Shorter vectors are treated as zero-padded. Rows with a null id or vector, or with a null or
    non-finite component, are dropped. Ids are deduplicated, keeping the lexicographically smallest
    vector.

    Each block or shard holds about ``tile_values`` components, and each merge combines up to
    ``fan_in`` partial results.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")
    types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    element_type = (
        "long" if all(isinstance(dtype, IntegralType) for dtype in types) else "double"
    )
    queries, num_blocks = _partition_vectors(
        queries, element_type, tile_values, "block"
    )
    candidates, num_shards = _partition_vectors(
        candidates, element_type, tile_values, "shard"
    )

    # Scores are negated so that an ascending sort puts the best match first.
    top_k = (
        queries.withColumn("shard", explode_range(num_shards))
        .groupBy("block", "shard")
        .cogroup(
            candidates.withColumn("block", explode_range(num_blocks)).groupBy(
                "block", "shard"
            )
        )
        .applyInArrow(
            lambda block, shard: _search_tile(block, shard, k, exclude_self),
            f"query_id long, branch long, best array<struct<loss: {element_type}, vec_id: long>>",
        )
    )
    merged = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias(
        "best"
    )
    while num_shards > 1:
        num_shards = math.ceil(num_shards / fan_in)
        top_k = top_k.groupBy(
            "query_id", (F.col("branch") % num_shards).alias("branch")
        ).agg(merged)
    hits = top_k.select("query_id", F.posexplode("best").alias("place", "hit"))
    rank = F.col("place") + 1
    score = -F.col("hit.loss")
    return hits.select(
        "query_id", rank.alias("rank"), "hit.vec_id", score.alias("score")
    )


def _partition_vectors(
    vectors: DataFrame, element_type: str, tile_values: int, bucket_col: str
) -> tuple[DataFrame, int]:
    """Return the valid vectors with their hash bucket in ``bucket_col``, and the bucket count."""
    valid_vectors = vectors.filter(
        F.col("vec_id").isNotNull() & is_finite(F.col("embedding"))
    ).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{element_type}>")
    )
    num_rows, max_dim = valid_vectors.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    num_buckets = max(math.ceil(num_rows * (max_dim or 1) / tile_values), 1)
    return (
        valid_vectors.withColumn(bucket_col, hash_bucket(["vec_id"], num_buckets)),
        num_buckets,
    )


def _to_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order and a zero-padded matrix of their vectors."""
    lengths = pc.list_value_length(table["embedding"]).to_numpy()
    values = pc.list_flatten(table["embedding"]).to_numpy()
    ids = table["vec_id"].to_numpy()
    vectors = np.zeros((len(ids), lengths.max(initial=0)), values.dtype)
    vectors[segment_ids(lengths), concat_ranges(0, lengths)] = values
    has_duplicates = len(np.unique(ids)) < len(ids)
    order = np.lexsort([*vectors.T[::-1], ids]) if has_duplicates else np.argsort(ids)
    order = order[run_bounds(ids[order])[:-1]]
    return ids[order], vectors[order]


def _negative_inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return the negated inner products, using the fastest exact arithmetic for integers."""
    dim = min(queries.shape[1], candidates.shape[1])
    left = queries[:, :dim]
    right = candidates[:, :dim].T
    if queries.dtype.kind == "f":
        return np.nan_to_num(-left @ right)
    left_floats = left.astype(np.float64)
    right_floats = right.astype(np.float64)
    if (
        dim * np.abs(left_floats).max(initial=0) * np.abs(right_floats).max(initial=0)
        < 2**52
    ):
        return (-left_floats @ right_floats).astype(np.int64)
    exact = -left.astype(object) @ right.astype(object)
    return exact.clip(-LONG_MAX, LONG_MAX).astype(np.int64)


def _smallest_k_indices(losses: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's k smallest values, sorted by value, then by index."""
    kth_loss = np.partition(losses, k - 1, axis=1)[:, k - 1 : k]
    selected = losses <= kth_loss
    for row in np.flatnonzero(selected.sum(axis=1) > k):
        tied = np.flatnonzero(losses[row] == kth_loss[row])
        selected[row, tied[k - selected[row].sum() :]] = False
    columns = np.nonzero(selected)[1].reshape(-1, k)
    order = np.argsort(np.take_along_axis(losses, columns, 1), axis=1, kind="stable")
    return np.take_along_axis(columns, order, 1)


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    (query_ids, queries), (ids, candidates) = _to_matrix(block), _to_matrix(shard)
    fetch_k = min(k + exclude_self, len(ids))
    best_ids = np.empty((len(query_ids), fetch_k), np.int64)
    best_losses = np.empty(best_ids.shape, queries.dtype)
    batch_size = max(MAX_SCORES_PER_BATCH // max(len(ids), 1), 1)
    for start in range(0, len(query_ids) if fetch_k else 0, batch_size):
        rows = slice(start, start + batch_size)
        losses = _negative_inner_products(queries[rows], candidates)
        columns = _smallest_k_indices(losses, fetch_k)
        best_ids[rows], best_losses[rows] = ids[columns], np.take_along_axis(
            losses, columns, 1
        )

    mask = (best_ids != query_ids[:, None]) | (not exclude_self)
    mask &= mask.cumsum(axis=1) <= k
    hits = pa.StructArray.from_arrays(
        [best_losses[mask], best_ids[mask]], ["loss", "vec_id"]
    )
    branch = np.full(len(query_ids), block["shard"][0].as_py() if block.num_rows else 0)
    top_k = pa.ListArray.from_arrays(offsets(mask.sum(axis=1)), hits)
    return pa.table({"query_id": query_ids, "branch": branch, "best": top_k})
