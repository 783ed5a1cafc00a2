"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.corpus import materialize_to_storage
from earshot.operators.joins import lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's minimum node, given (node, root) edges with root < node.

    The minimum nodes themselves are omitted. The iteration count is logarithmic in the length of
    the longest path, and no iteration collects a node's full adjacency list.
    """
    edges = materialize_to_storage(edges.select("node", "root").distinct(), "links")
    while not _is_star_forest(edges):
        large_star_edges = materialize_to_storage(_large_star(edges), "links")
        edges = materialize_to_storage(_small_star(large_star_edges), "links")
    return edges


def _min_root_per_node(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("root").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's minimum neighbor, if it has a smaller one."""
    joined_df = lookup(edges, _min_root_per_node(edges, "root"), ["root"])
    return joined_df.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum root, and connect its other roots to that root."""
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = lookup(edges, _min_root_per_node(edges, "node"), ["node"])
    return joined_df.select(node.alias("node"), F.col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node that has a root appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("has_root") == 1) & (F.col("n") > 1)).count() == 0
