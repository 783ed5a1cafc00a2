"""Exact top-N search over each listener's unrated podcasts, without a full cross join.

The catalogue is partitioned into cells, with likely high scorers first. A podcast's score is at
most its bias plus the product of the podcast and listener factor norms. Each listener is scored
against the first cell, then only against cells whose upper bound reaches their Nth best score, so
pruning is lossless. Podcasts and listeners are shuffled into tiles of bounded size; neither side
is broadcast or collected.
"""

from operator import call

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.numeric import dot, fill_null, integer_divide
from earshot.ml import scoring
from earshot.operators.joins import null_safe_join, lookup
from earshot.operators.ordered import with_running_totals
from earshot.operators.ranking import top_n_per_key
from earshot.session import run_concurrently, materialize

# Serialize the scoring module with the tasks so executors don't need this package installed.
cloudpickle.register_pickle_by_value(scoring)

# Number of weights per podcast cell or listener block. Each row also adds a fixed overhead,
# which bounds the row count too.
TILE_WEIGHTS = 1 << 18
ROW_OVERHEAD = 32

# Each cell has an upper bound for this many geometrically decreasing user vector norms.
NORM_STEPS = 64
NORM_STEP_RATIO = 1.08

MATCH_SCHEMA = "user_id string, item string, score double"

SCORE_TOLERANCE = 1e-9
NO_SCORE_THRESHOLD = float("-inf")


def recommend_unrated(
    users: DataFrame,
    podcasts: DataFrame,
    ratings: DataFrame,
    n: int,
    tile_weights: int = TILE_WEIGHTS,
) -> DataFrame:
    """Return up to ``n`` podcasts per user that are not in ``ratings``, with ``score`` and ``rank``.

    The score is the podcast's ``bias`` plus the dot product of the podcast and user ``factors``.
    Ties are broken by ascending podcast_id. ``tile_weights`` does not affect the result.
    """
    user_vectors = _build_factor_vectors(
        users.withColumn("bias", F.lit(1.0)), "user_id"
    )
    item_vectors = _build_factor_vectors(
        podcasts.withColumnRenamed("podcast_id", "item"), "item"
    )
    jobs = [
        lambda: materialize(user_vectors, "tastes"),
        lambda: materialize(_assign_cells(item_vectors, tile_weights), "cells"),
    ]
    users, cells = run_concurrently(users.sparkSession, call, jobs)

    def search_cells(
        user_cells: DataFrame, items: DataFrame, rated_pairs: DataFrame
    ) -> DataFrame:
        podcast_cells = items.select(F.col("item").alias("podcast_id"), "cell")
        # Exclusion lists are bounded by the cell size, even for a listener who rated everything.
        exclusions = (
            lookup(
                rated_pairs.select("user_id", "podcast_id"),
                podcast_cells,
                ["podcast_id"],
                "inner",
            )
            .groupBy("user_id", "cell")
            .agg(F.collect_list("podcast_id").alias("excluded"))
        )
        listeners = user_cells.join(exclusions, ["user_id", "cell"], "left")
        return _score_tiles(
            listeners, items, _count_user_blocks(user_cells, tile_weights), n
        )

    is_first_cell = F.col("cell") == 0
    first_cell_users = users.withColumns(
        {"cell": F.lit(0), "floor": F.lit(NO_SCORE_THRESHOLD)}
    )
    initial_matches = search_cells(
        first_cell_users, cells.filter(is_first_cell), ratings
    )
    if cells.filter(~is_first_cell).isEmpty():
        return merge_top_matches(initial_matches, n)

    initial_matches = materialize(initial_matches, "matches")
    nth_score = F.when(F.count("*") == n, F.min("score") - SCORE_TOLERANCE)
    thresholds = initial_matches.groupBy("user_id").agg(nth_score.alias("floor"))
    max_norm = users.agg(fill_null(F.max("length"), 0.0)).first()[0]
    norm_step = F.floor(F.log(NORM_STEP_RATIO, F.try_divide(F.lit(max_norm), "length")))
    users_with_thresholds = users.join(thresholds, "user_id", "left").fillna(
        NO_SCORE_THRESHOLD, "floor"
    )
    users_with_thresholds = users_with_thresholds.withColumn(
        "step", F.least(norm_step, F.lit(NORM_STEPS - 1))
    )
    users_with_thresholds = materialize(users_with_thresholds, "floors")

    bounds = materialize(_compute_cell_upper_bounds(cells, max_norm), "bounds")
    candidate_cells = _cells_in_reach(
        users_with_thresholds, bounds, tile_weights
    ).filter(~is_first_cell)
    user_cells = materialize(
        users_with_thresholds.join(candidate_cells, "user_id"), "visitors"
    )
    remaining_matches = search_cells(
        user_cells, cells, ratings.join(user_cells, "user_id", "left_semi")
    )
    return merge_top_matches(initial_matches.unionByName(remaining_matches), n)


def merge_top_matches(matches: DataFrame, n: int) -> DataFrame:
    """Merge per-tile matches into each user's overall top ``n``."""
    matches = matches.withColumnRenamed("item", "podcast_id")
    return top_n_per_key(matches, ["user_id"], [F.desc("score"), "podcast_id"], n)


def vector_cost() -> Column:
    return F.array_size("terms") + ROW_OVERHEAD


def _build_factor_vectors(rows: DataFrame, key: str) -> DataFrame:
    """Build ``[bias, *factors]`` vectors, with the L2 norm of the factors alone as ``length``."""
    return rows.select(
        key,
        F.sequence(F.lit(0), F.array_size("factors")).alias("terms"),
        F.concat(F.array("bias"), "factors").alias("weights"),
        F.sqrt(dot("factors", "factors")).alias("length"),
    )


def _assign_cells(item_vectors: DataFrame, tile_weights: int) -> DataFrame:
    """Assign podcasts to cells, high bias or factor norm first, to keep later cells' bounds low."""
    prioritized = item_vectors.withColumn(
        "promise", F.col("weights")[0] + F.col("length") ** 2 / 2
    )
    with_totals = with_running_totals(
        prioritized, [], [F.desc("promise"), "item"], vector_cost()
    )
    cell = integer_divide(F.col("running_total") - vector_cost(), tile_weights)
    return with_totals.select(cell.alias("cell"), *item_vectors.columns)


def _compute_cell_upper_bounds(cells: DataFrame, max_norm: float) -> DataFrame:
    """Compute each cell's score upper bound at each user norm step, starting from ``max_norm``."""
    norms = F.lit([max_norm / NORM_STEP_RATIO**step for step in range(NORM_STEPS)])
    upper_bounds = (
        cells.select("*", F.posexplode(norms).alias("step", "taste"))
        .groupBy("cell", F.col("step").alias("terms"))
        .agg(
            F.max(F.col("weights")[0] + F.col("length") * F.col("taste")).alias(
                "weights"
            )
        )
    )
    return (
        upper_bounds.groupBy(F.col("cell").cast("string").alias("item"))
        .agg(F.collect_list(F.struct("terms", "weights")).alias("entries"))
        .select("item", "entries.terms", "entries.weights")
    )


def _cells_in_reach(
    users: DataFrame, bounds: DataFrame, tile_weights: int
) -> DataFrame:
    """Return cells whose bound at a user's ``step`` reaches their ``floor``, paging the bounds."""
    users = users.withColumns(
        {"terms": F.array("step"), "weights": F.array(F.lit(1.0))}
    )
    num_pages = bounds.agg(F.ceil(F.sum(vector_cost()) / tile_weights)).first()[0]
    paged_bounds = bounds.withColumn("cell", F.col("item").cast("long") % num_pages)
    user_pages = users.withColumn(
        "cell", F.explode(F.sequence(F.lit(0), F.lit(num_pages - 1)))
    )
    block_counts = _count_user_blocks(user_pages, tile_weights)
    matches = _score_tiles(
        user_pages.withColumn("excluded", F.lit(None)), paged_bounds, block_counts, None
    )
    return matches.select("user_id", F.col("item").cast("long").alias("cell"))


def _count_user_blocks(user_cells: DataFrame, tile_weights: int) -> DataFrame:
    """Count the ``blocks`` needed to hold the users assigned to each ``cell``."""
    by_cell = user_cells.groupBy(F.col("cell").cast("long").alias("cell"))
    num_blocks = F.ceil(F.sum(vector_cost()) / tile_weights)
    return materialize(by_cell.agg(num_blocks.alias("blocks")), "blocks")


def _score_tiles(
    user_cells: DataFrame, items: DataFrame, block_counts: DataFrame, n: int | None
) -> DataFrame:
    """Score users against the items in their assigned ``cell``.

    A cell's items are replicated for each block of users, so no task gets more than one tile.
    """
    user_cells = user_cells.withColumn("cell", F.col("cell").cast("long"))
    listeners = null_safe_join(user_cells, block_counts, ["cell"], "inner").withColumns(
        {
            "block": F.pmod(F.xxhash64("user_id"), "blocks"),
            "excluded": fill_null("excluded", F.array()).cast("array<string>"),
        }
    )
    replicated_items = items.join(block_counts, "cell").select(
        *items.columns,
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    )
    return (
        listeners.groupBy("cell", "block")
        .cogroup(replicated_items.groupBy("cell", "block"))
        .applyInArrow(
            lambda block, cell: scoring.top_n_items(block, cell, n), MATCH_SCHEMA
        )
    )
