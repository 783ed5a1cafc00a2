"""Cluster near duplicates with ProbMinHash, LSH banding, exact checks and connected components.

Candidate pairs are never materialized. LSH buckets with the same leader document form a candidate
group, which is verified in tiles of bounded size. Each tile emits only the edges needed to connect
its clusters. Cost is linear in the size of a cluster, even if it holds a third of all rows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.arrays import run_bounds, segment_sums
from earshot.llm.batches import map_texts, iter_slices
from earshot.llm.components import connected_components
from earshot.llm.corpus import explode_range, hash_bucket, materialize_to_storage
from earshot.llm.probminhash import ShingleBags
from earshot.operators.joins import bloom_semi_join, lookup
from earshot.operators.ranking import first_per_key

# ``size`` counts a text's distinct shingles; ``repeats`` counts their occurrences after the first.
SKETCH_TYPE = pa.struct(
    {"size": pa.int64(), "repeats": pa.float64(), "buckets": pa.list_(pa.int64())}
)

# Prevents floating-point error from dropping a pair that is exactly at the threshold.
TOLERANCE = 1e-9

# Fixed per-document overhead, in shingles. Bounds the number of documents per tile.
ROW_OVERHEAD_SHINGLES = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Two texts are near duplicates if the probability Jaccard similarity of their lowercased,
    frequency-weighted shingles is at least ``threshold``. 32 bands of 6 registers detect a pair
    with similarity 0.8 with probability 0.99994. ``tile_shingles`` is the approximate number of
    shingles a task compares at a time; it does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6
    tile_shingles: int = 1 << 18

    def bags(self, texts: pa.Array | pa.ChunkedArray) -> ShingleBags:
        return ShingleBags(pc.utf8_lower(texts), self.shingle_words)

    def sketch(self, texts: pa.Array) -> pa.Array:
        bags = self.bags(texts)
        keys = bags.band_keys(self.bands, self.band_rows).ravel()
        buckets = pa.ListArray.from_arrays(np.arange(len(bags) + 1) * self.bands, keys)
        columns = [
            np.diff(bags.bounds),
            segment_sums(bags.weights - 1, bags.bounds),
            buckets,
        ]
        return pa.StructArray.from_arrays(columns, fields=list(SKETCH_TYPE))

    def link(self, tile: pa.Table) -> pa.Table:
        """Return the edges that merge clusters in a tile, skipping pairs already connected."""
        bags = self.bags(tile["text"])
        min_similarity = self.threshold - TOLERANCE
        initial_labels = tile["class_id"].to_numpy()
        labels = initial_labels.copy()
        is_candidate = np.triu(bags.similarity_bounds() >= min_similarity, 1)
        for i in np.flatnonzero(is_candidate.any(axis=1)):
            for j in np.flatnonzero(is_candidate[i] & (labels != labels[i])):
                low, high = sorted((labels[i], labels[j]))
                if low != high and bags.similarity(i, j) >= min_similarity:
                    labels[labels == high] = low
        changed = labels != initial_labels
        return pa.table({"node": initial_labels[changed], "root": labels[changed]})

    def holders(self, doc_ids: np.ndarray, texts: pa.Array) -> pa.RecordBatch:
        """Return each shingle's document count, an example doc_id and its weight share there."""
        bags = self.bags(texts)
        order = np.argsort(bags.shingles)
        bounds = run_bounds(bags.shingles[order])
        indices = order[bounds[:-1]]
        columns = [
            bags.shingles[indices].view(np.int64),
            np.diff(bounds),
            doc_ids[bags.rows[indices]],
        ]
        return pa.record_batch(
            [*columns, bags.shares()[indices]], ["shingle", "n", "doc_id", "share"]
        )


def cluster_near_duplicates(
    docs: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per doc_id with its ``class_id``, the smallest id in its cluster.

    Identical texts, including empty ones, always share a cluster. A null text forms its own
    cluster. Rows with the same id count as one document, verified using their minimum text.
    Rows with a null id are dropped, and other columns are ignored.
    """
    text = F.make_valid_utf8(F.col("text").cast("string")).alias("text")
    texts = docs.select(F.col("doc_id").cast("long"), text).dropna(subset="doc_id")
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    sketch = map_texts(
        F.col("text"), resemblance.sketch, SKETCH_TYPE, 1 << 18, 256
    ).alias("sketch")
    sketches = materialize_to_storage(
        texts.select("doc_id", digest, sketch), "sketches"
    )
    unique_docs = materialize_to_storage(
        sketches.dropna(subset="digest")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch"))
        .select("digest", "doc_id", "sketch.*"),
        "originals",
    )

    candidates = _build_candidate_groups(unique_docs)
    candidate_texts = bloom_semi_join(texts, candidates.select("doc_id"))
    candidate_texts = candidate_texts.groupBy("doc_id").agg(F.min("text").alias("text"))
    roots = _verify_candidates(
        candidates, materialize_to_storage(candidate_texts, "candidates"), resemblance
    )

    clusters = _with_class_id(unique_docs, roots).select("digest", "class_id")
    return (
        lookup(sketches.select("doc_id", "digest"), clusters, ["digest"])
        .groupBy("doc_id")
        .agg(F.min(F.coalesce("class_id", "doc_id")).alias("class_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, with all its columns.

    If several rows share that id, one with the minimum text is kept, so reruns keep the same text.
    """
    clusters = cluster_near_duplicates(docs, resemblance)
    canonical_ids = materialize_to_storage(
        clusters.select(F.col("class_id").alias("doc_id")).distinct(), "keepers"
    )
    rows = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    deduplicated = first_per_key(
        bloom_semi_join(rows, canonical_ids), ["doc_id"], [F.asc_nulls_last("row.text")]
    )
    return deduplicated.select("row.*")


def _build_candidate_groups(unique_docs: DataFrame) -> DataFrame:
    """Group documents so that those sharing an LSH bucket share a ``leader``.

    The leader is the bucket's shortest document, because it has the least content beyond what the
    members have in common.
    """
    banded = unique_docs.select(
        F.explode("buckets").alias("bucket"), "doc_id", "size", "repeats"
    )
    sort_key = F.shiftleft("size", 32) + hash_bucket(["doc_id"], 1 << 32)
    leaders = materialize_to_storage(
        banded.groupBy("bucket")
        .agg(F.min_by("doc_id", sort_key).alias("leader"), F.count("*").alias("n"))
        .filter(F.col("n") > 1)
        .drop("n"),
        "leaders",
    )
    candidates = lookup(banded, leaders, ["bucket"], "inner", spread_by=["doc_id"])
    candidates = materialize_to_storage(
        candidates.drop("bucket").distinct(), "neighbourhoods"
    )
    return candidates.withColumn("load", F.col("size") + ROW_OVERHEAD_SHINGLES)


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Cluster similar documents within each tile, then check the remaining pairs across tiles."""
    tile_counts = candidates.groupBy("leader").agg(
        _num_tiles(F.sum("load"), resemblance).alias("tiles")
    )
    candidates = materialize_to_storage(
        lookup(candidates, tile_counts, ["leader"]), "tiles"
    )
    assigned_tile = F.array(hash_bucket(["leader", "doc_id"], F.col("tiles")))
    all_tiles = F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)
    tiles = F.when(F.col("doc_id") == F.col("leader"), all_tiles).otherwise(
        assigned_tile
    )
    assignments = candidates.withColumn("tile", F.explode(tiles)).withColumn(
        "class_id", F.col("doc_id")
    )
    roots = connected_components(_links(assignments, texts, resemblance))

    large_groups = candidates.filter(F.col("tiles") > 1)
    if large_groups.isEmpty():
        return roots
    remaining = _prune_candidates(large_groups, texts, resemblance)
    assignments = _assign_cross_tile_comparisons(
        materialize_to_storage(_with_class_id(remaining, roots), "crowds"), resemblance
    )
    new_edges = materialize_to_storage(_links(assignments, texts, resemblance), "links")
    return (
        roots
        if new_edges.isEmpty()
        else connected_components(roots.unionByName(new_edges))
    )


def _prune_candidates(
    candidates: DataFrame, texts: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Drop candidates whose exclusive shingles keep their similarity below the threshold.

    This removes the many documents that share a passage or template without being near duplicates.
    Only non-exclusive shingles can match. The upper bound assumes a best-case match that contains
    all of them, is as short as the group's shortest document and repeats only those shingles.
    """
    group_stats = candidates.groupBy("leader").agg(
        F.min("size").alias("least_size"), F.max("repeats").alias("most_repeats")
    )
    max_overlap = F.col("size") - F.col("own_count") + F.col("most_repeats")
    share = 1 - F.col("own_share")
    other_share = F.least(
        max_overlap / (F.col("least_size") + F.col("most_repeats")), F.lit(1.0)
    )
    threshold = resemblance.threshold - TOLERANCE
    return (
        lookup(candidates, group_stats, ["leader"])
        .join(
            _count_exclusive_shingles(candidates, texts, resemblance), "doc_id", "left"
        )
        .fillna(0, ["own_count", "own_share"])
        .filter(
            (share >= threshold)
            & (
                share * other_share
                >= threshold * (share + other_share - share * other_share)
            )
        )
        .select(*candidates.columns)
    )


def _count_exclusive_shingles(
    candidates: DataFrame, texts: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Count the shingles unique to each candidate and sum their share of its weight."""

    def compute_shingle_stats(batches):
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            for chunk in iter_slices(batch["text"], 4 << 20):
                yield resemblance.holders(doc_ids, chunk)
                doc_ids = doc_ids[len(chunk) :]

    return (
        bloom_semi_join(texts, candidates.select("doc_id"))
        .mapInArrow(
            compute_shingle_stats, "shingle long, n long, doc_id long, share double"
        )
        .groupBy("shingle")
        .agg(
            F.sum("n").alias("n"),
            F.max("doc_id").alias("doc_id"),
            F.max("share").alias("share"),
        )
        .filter(F.col("n") == 1)
        .groupBy("doc_id")
        .agg(F.count("*").alias("own_count"), F.sum("share").alias("own_share"))
    )


def _assign_cross_tile_comparisons(
    candidates: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Pair tiles so that documents outside a group's largest cluster are compared with all others.

    Those documents fill the first (outer) tiles and the largest cluster fills the remaining (inner)
    tiles. Each outer tile is paired with every other tile; inner tiles need no mutual comparison.
    """
    cluster_loads = candidates.groupBy("leader", "class_id").agg(
        F.sum("load").alias("load")
    )
    layout = cluster_loads.groupBy("leader").agg(
        F.max_by("class_id", F.struct("load", "class_id")).alias("largest"),
        _num_tiles(F.sum("load") - F.max("load"), resemblance).alias("outer"),
        _num_tiles(F.max("load"), resemblance).alias("inner"),
    )
    n_outer = F.col("outer")
    n_inner = F.col("inner")
    in_largest = F.col("class_id") == F.col("largest")
    tile = F.when(in_largest, n_outer + hash_bucket(["doc_id"], n_inner)).otherwise(
        hash_bucket(["doc_id"], n_outer)
    )
    return (
        lookup(
            candidates,
            materialize_to_storage(layout.filter(n_outer > 0), "layout"),
            ["leader"],
            "inner",
        )
        .withColumn("own", tile)
        .withColumn(
            "other",
            explode_range(F.when(in_largest, n_outer).otherwise(n_outer + n_inner)),
        )
        .filter(F.col("own") != F.col("other"))
        .withColumn(
            "tile",
            F.least("own", "other") * (n_outer + n_inner) + F.greatest("own", "other"),
        )
    )


def _links(
    seated: DataFrame, texts: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    return (
        seated.join(texts, "doc_id")
        .select("leader", "tile", "class_id", "text")
        .groupBy("leader", "tile")
        .applyInArrow(lambda tile: resemblance.link(tile), "node long, root long")
    )


def _with_class_id(rows: DataFrame, roots: DataFrame) -> DataFrame:
    with_roots = rows.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return with_roots.withColumn("class_id", F.coalesce("root", "doc_id")).drop("root")


def _num_tiles(load: Column, resemblance: SimilarityConfig) -> Column:
    return F.ceil(load / resemblance.tile_shingles)
