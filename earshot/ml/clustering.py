"""K-means listener segmentation and the saved model that assigns listeners to segments."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple, Self

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.numeric import euclidean_distance
from earshot.ml.preparation import (
    SEED,
    Scales,
    repartition_for_training,
    fit_scales,
    standardise_columns,
)
from earshot.ml.registry import ModelRegistry
from earshot.ml.user_features import USER_FEATURES
from earshot.session import run_concurrently, persisted
from earshot.sources.warehouse import Warehouse

MODEL_NAME = "segments/best"
SEGMENT_COUNTS = range(2, 11)


class Audience(NamedTuple):
    """All users, with their standardised feature vectors in the ``point`` column."""

    users: DataFrame
    scales: Scales
    size: int
    different_points: int


class Clustering(NamedTuple):
    """A k-means result. ``centers`` covers only non-empty clusters, largest first."""

    k: int
    centers: list[list[float]]
    inertia: float
    silhouette: float


def _feature_array(scales: Scales) -> Column:
    return F.array(*standardise_columns(scales).values())


@contextmanager
def cached_audience(features: DataFrame) -> Iterator[Audience]:
    """Yield the audience, cached in a deterministic order so that training is reproducible."""
    user_count, distinct_count = features.agg(
        F.count("*"), F.count_distinct(*USER_FEATURES)
    ).first()
    scales = fit_scales(features, USER_FEATURES)
    vectors = features.select(
        "user_id", array_to_vector(_feature_array(scales)).alias("point")
    )
    with persisted(repartition_for_training(vectors, user_count, "user_id")) as users:
        yield Audience(users, scales, user_count, distinct_count)


def _fit_clustering(users: DataFrame, k: int) -> Clustering:
    k_means = KMeans(
        k=k, seed=SEED, solver="row", featuresCol="point", predictionCol="cluster"
    )
    # Passing the cached DataFrame directly would make k-means deserialise it on every iteration.
    model = k_means.fit(users.select("point"))
    assignments = model.transform(users)
    summary = Summarizer.metrics("count", "variance").summary(F.col("point"))
    cluster_stats = dict(assignments.groupBy("cluster").agg(summary).collect())
    inertia = sum(
        float(variance.sum()) * (size - 1) for size, variance in cluster_stats.values()
    )

    evaluator = ClusteringEvaluator(featuresCol="point", predictionCol="cluster")
    silhouette = evaluator.evaluate(assignments) if len(cluster_stats) > 1 else 0.0
    centers = model.clusterCenters()
    labels_by_size = sorted(
        cluster_stats, key=lambda label: (-cluster_stats[label]["count"], label)
    )
    return Clustering(
        k, [centers[label].tolist() for label in labels_by_size], inertia, silhouette
    )


def fit_candidate_clusterings(audience: Audience) -> list[Clustering]:
    """Fit k-means for each candidate k below the number of distinct feature vectors."""
    users = audience.users
    k_values = [k for k in SEGMENT_COUNTS if k < audience.different_points]
    return run_concurrently(
        users.sparkSession,
        partial(_fit_clustering, users),
        k_values,
        len(SEGMENT_COUNTS),
    )


def select_best_clustering(clusterings: list[Clustering]) -> Clustering:
    return max(
        clusterings, key=lambda clustering: (clustering.silhouette, -clustering.k)
    )


@dataclass(frozen=True)
class SegmentModel:
    """Scaling parameters and centroids for segmenting listeners, including unseen ones."""

    scales: Scales
    centers: list[list[float]]

    @classmethod
    def train(cls, features: DataFrame, num_segments: int | None = None) -> Self:
        """Fit ``num_segments`` clusters, or choose k by silhouette score if it is None."""
        with cached_audience(features) as audience:
            candidates = (
                fit_candidate_clusterings(audience) if num_segments is None else []
            )
            candidates = candidates or [
                _fit_clustering(audience.users, num_segments or SEGMENT_COUNTS[0])
            ]
        return cls(audience.scales, select_best_clustering(candidates).centers)

    def assign(self, features: DataFrame) -> DataFrame:
        """Add the standardised ``coordinates`` and the ``segment_id`` of the nearest centroid."""
        distances = F.transform(
            F.lit(self.centers),
            lambda center: euclidean_distance("coordinates", center),
        )
        nearest_index = F.array_position("distances", F.array_min("distances")) - 1
        return (
            features.withColumn("coordinates", _feature_array(self.scales))
            .withColumn("distances", distances)
            .withColumn("segment_id", nearest_index.cast("int"))
            .drop("distances")
        )

    def locate(self, features: dict[str, float]) -> list[float]:
        """Return the standardised coordinates for one set of feature values."""
        return [
            (features[name] - mean) / stddev if stddev else 0.0
            for name, (mean, stddev) in self.scales.items()
        ]


def load_or_train_segment_model(
    warehouse: Warehouse,
    features: DataFrame,
    num_segments: int | None = None,
    retrain: bool = False,
) -> SegmentModel:
    """Load the saved model, training it first if needed. Reusing it keeps segment ids stable."""
    registry = ModelRegistry(
        warehouse, MODEL_NAME if num_segments is None else f"segments/{num_segments}"
    )
    saved = registry.reuse_or_train(
        lambda _: asdict(SegmentModel.train(features, num_segments)), retrain
    )
    return SegmentModel(**saved.details)
