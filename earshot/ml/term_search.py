"""Exact top-N search for each listener's unrated podcasts, scored by shared terms.

A podcast with a long description can rank first for almost any listener, so the catalogue cannot be
pruned up front. Instead, every user partition (block) is paired with every podcast partition (cell)
to form a tile. Each task computes a cheap upper bound per pair and an exact score only for the few
pairs that could reach the top N. The number of bounds is O(users * podcasts), but each task holds a
single tile of bounded size, and nothing is broadcast or collected.
"""

import math

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from earshot.ml import scoring
from earshot.ml.search import MATCH_SCHEMA, merge_top_matches, vector_cost
from earshot.operators.reshape import union_by_name
from earshot.session import materialize

# Target number of weights per cell or block. Each vector is shuffled once per partition of the
# other side, so tiles are as large as comfortably fits in a task.
TERM_TILE_WEIGHTS = 1 << 23

# Memory cost of one rated (user, podcast) pair, measured in weights.
PAIR_WEIGHTS = 4


def recommend_unrated_by_terms(
    users: DataFrame,
    podcasts: DataFrame,
    ratings: DataFrame,
    n: int,
    tile_size: int = TERM_TILE_WEIGHTS,
) -> DataFrame:
    """Return up to ``n`` podcasts per user that are not in ``ratings``, with ``score`` and ``rank``.

    Users and podcasts are sparse vectors (``terms``, ``weights``), scored by dot product. Terms are
    vocabulary indices. Ties are broken by ascending podcast_id. ``tile_size``, measured in weights,
    does not affect the result.
    """
    users = materialize(users.select("user_id", "terms", "weights"), "tastes")
    num_cells = max(math.ceil(_total_vector_cost(podcasts) / tile_size), 1)
    user_cost = _total_vector_cost(users) + PAIR_WEIGHTS * ratings.count() / num_cells
    parallelism = users.sparkSession.sparkContext.defaultParallelism
    num_blocks = math.ceil(max(user_cost / tile_size, parallelism / num_cells))

    def assign_tile(df: DataFrame, block: Column, cell: Column) -> DataFrame:
        df = df.withColumn("block", block).withColumn("cell", cell)
        tile = (F.col("block") * num_cells + F.col("cell")).cast("int")
        return df.withColumn("tile", tile).drop("block", "cell")

    def group_by_tile(df: DataFrame) -> GroupedData:
        # Hash partitioning on so few keys would give some tasks several tiles and others none.
        df = df.withColumnRenamed("podcast_id", "item")
        return df.repartitionById(num_blocks * num_cells, "tile").groupBy("tile")

    block = F.pmod(F.xxhash64("user_id"), num_blocks)
    cell = F.pmod(F.xxhash64("podcast_id"), num_cells)
    tiled_users = assign_tile(users, block, _explode_partition_ids(num_cells))
    tiled_ratings = assign_tile(ratings.select("user_id", "podcast_id"), block, cell)
    tiled_items = assign_tile(
        podcasts.select("podcast_id", "terms", "weights"),
        _explode_partition_ids(num_blocks),
        cell,
    )
    tiles = group_by_tile(union_by_name([tiled_users, tiled_ratings])).cogroup(
        group_by_tile(tiled_items)
    )
    matches = tiles.applyInArrow(
        lambda user_table, item_table: scoring.top_n_items_sparse(
            user_table, item_table, n
        ),
        MATCH_SCHEMA,
    )
    return merge_top_matches(matches, n)


def _total_vector_cost(vectors: DataFrame) -> int:
    return vectors.agg(F.sum(vector_cost())).first()[0] or 0


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))
