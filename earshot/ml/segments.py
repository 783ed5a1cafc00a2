"""Listener segmentation and analysis of the features that distinguish segments.

Jobs that take a warehouse share the segment model saved there, which keeps segment IDs consistent
across jobs and runs. The model is trained if none exists or ``retrain`` is set.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.defaults import AS_OF
from earshot.functions.numeric import euclidean_distance
from earshot.ml.clustering import (
    SegmentModel,
    cached_audience,
    select_best_clustering,
    fit_candidate_clusterings,
    load_or_train_segment_model,
)
from earshot.ml.personas import match_persona
from earshot.ml.preparation import SEED, repartition_for_training
from earshot.ml.user_features import (
    PREFERENCES,
    USER_FEATURES,
    read_user_features,
    with_risk_and_preferences,
)
from earshot.session import create_local_dataframe, materialize
from earshot.sources.raw import Source
from earshot.sources.tables import TableSpec
from earshot.sources.warehouse import Warehouse

USER_SEGMENTS = TableSpec("gold", "user_segments")
USER_PROFILES = TableSpec("gold", "user_profiles")
SEGMENTS = TableSpec("gold", "segments")
USER_COORDINATES = TableSpec("gold", "user_coordinates")

MIN_USERS = 10
COMPONENTS = 10
FOREST_TREES = 100
TOP_CHARACTERISTICS = 3

SEGMENT_SCHEMA = """
    center array<double>, segment_id int, user_count bigint, percentage double,
    characteristics map<string, double>, top_characteristics array<string>, segment_name string,
    ltv_estimate double, description string, suggested_actions array<string>
"""


class Segmentation(NamedTuple):
    """Segment summaries, users with their features and segment, and the user count (``size``)."""

    segments: DataFrame
    members: DataFrame
    size: int


def _materialize_features(
    spark: SparkSession, source: Source, as_of: datetime
) -> DataFrame:
    return materialize(read_user_features(spark, source, as_of), "user-features")


def _sort_keys_by_value_desc(values: dict[str, float]) -> list[str]:
    return sorted(values, key=lambda name: (-values[name], name))


def _summarize_segments(
    model: SegmentModel, assignments: DataFrame, total_users: int
) -> list[tuple]:
    """Return one ``SEGMENT_SCHEMA`` row per non-empty segment."""
    segment_stats = assignments.groupBy("segment_id").agg(
        F.count("*"), *map(F.avg, USER_FEATURES)
    )
    rows = []
    for segment_id, user_count, *averages in sorted(segment_stats.collect()):
        means = dict(zip(USER_FEATURES, averages, strict=True))
        base_fields = (
            model.locate(means),
            segment_id,
            user_count,
            100 * user_count / total_users,
        )
        top_features = _sort_keys_by_value_desc(means)[:TOP_CHARACTERISTICS]
        rows.append((*base_fields, means, top_features, *match_persona(means)))
    return rows


def segment_listeners(
    warehouse: Warehouse,
    source: Source,
    as_of: datetime,
    num_segments: int | None,
    retrain: bool,
) -> Segmentation:
    """Assign each listener to a segment. Return an empty result below ``MIN_USERS`` users."""
    features = _materialize_features(warehouse.spark, source, as_of)
    user_count = features.count()
    if user_count < MIN_USERS:
        placeholder_columns = {
            "coordinates": F.array(F.lit(0.0)),
            "segment_id": F.lit(0),
        }
        assignments = features.withColumns(placeholder_columns)
        segment_rows = []
        user_count = 0
    else:
        model = load_or_train_segment_model(warehouse, features, num_segments, retrain)
        assignments = model.assign(features)
        segment_rows = _summarize_segments(model, assignments, user_count)
    segments = create_local_dataframe(warehouse.spark, segment_rows, SEGMENT_SCHEMA)
    # Safe to broadcast: one row per segment, regardless of the number of users.
    members = assignments.join(F.broadcast(segments), "segment_id").withColumns(
        {
            "predicted_ltv": F.col("ltv_estimate"),
            "distance_to_center": euclidean_distance("coordinates", "center"),
        }
    )
    return Segmentation(segments.drop("center"), members, user_count)


def user_segmentation(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
    segments: int | None = None,
    retrain: bool = False,
) -> DataFrame:
    """Cluster listeners by behaviour and assign each a named segment and a lifetime value.

    If ``segments`` is not given, the segment count with the best silhouette score is used.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    assignments = segment_listeners(
        warehouse, source, as_of, segments, retrain
    ).members.select(
        "user_id", "segment_id", "segment_name", "predicted_ltv", "distance_to_center"
    )
    return warehouse.publish(USER_SEGMENTS, assignments)


def user_profiles(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
    segments: int | None = None,
    retrain: bool = False,
) -> DataFrame:
    """Build one row per listener: segment, lifetime value, churn risk, preferences and features."""
    warehouse = Warehouse(spark, warehouse_dir)
    members = segment_listeners(warehouse, source, as_of, segments, retrain).members
    profiles = with_risk_and_preferences(members).select(
        "user_id",
        "segment_id",
        "segment_name",
        "predicted_ltv",
        "risk_score",
        *PREFERENCES,
        *USER_FEATURES,
    )
    return warehouse.publish(USER_PROFILES, profiles)


def segment_count_selection(
    spark: SparkSession, source: Source, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare clusterings of 2 to 10 segments by inertia and silhouette score and flag the best.

    The silhouette score uses squared distances, so it is computed over all users in linear time.
    """
    with cached_audience(_materialize_features(spark, source, as_of)) as audience:
        candidates = fit_candidate_clusterings(audience)
    rows = [
        (
            c.k,
            audience.size,
            c.inertia,
            c.silhouette,
            c is select_best_clustering(candidates),
        )
        for c in candidates
    ]
    schema = (
        "k int, user_count bigint, inertia double, silhouette double, is_chosen boolean"
    )
    return create_local_dataframe(spark, rows, schema)


def segment_profiles(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
    segments: int | None = None,
    retrain: bool = False,
) -> DataFrame:
    """Return each segment's name, profile and LTV. The published table adds suggested actions."""
    warehouse = Warehouse(spark, warehouse_dir)
    profiles = segment_listeners(warehouse, source, as_of, segments, retrain).segments
    return warehouse.publish(SEGMENTS, profiles.coalesce(1)).select(
        "segment_id",
        "segment_name",
        "user_count",
        "percentage",
        "ltv_estimate",
        "characteristics",
        "top_characteristics",
    )


def segment_feature_importance(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
    segments: int | None = None,
    retrain: bool = False,
) -> DataFrame:
    """Rank features by their importance in a random forest trained to predict the segment."""
    warehouse = Warehouse(spark, warehouse_dir)
    _, members, user_count = segment_listeners(
        warehouse, source, as_of, segments, retrain
    )
    importances = {}
    if user_count:
        training_data = repartition_for_training(
            members.select("user_id", "segment_id", "coordinates"),
            user_count,
            "user_id",
        ).withColumn("point", array_to_vector(F.col("coordinates")))
        model = RandomForestClassifier(
            featuresCol="point", labelCol="segment_id", numTrees=FOREST_TREES, seed=SEED
        ).fit(training_data)
        importances = dict(
            zip(USER_FEATURES, model.featureImportances.toArray().tolist(), strict=True)
        )
    rows = [
        (name, importances[name], rank)
        for rank, name in enumerate(_sort_keys_by_value_desc(importances), 1)
    ]
    return create_local_dataframe(
        spark, rows, "feature_name string, importance double, rank int"
    )


def user_feature_components(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Compute the top ten principal components of user features and save each user's projection."""
    schema = (
        "component int, explained_variance_ratio double, loadings map<string, double>"
    )
    with cached_audience(_materialize_features(spark, source, as_of)) as audience:
        if audience.size < MIN_USERS or audience.different_points < 2:
            return create_local_dataframe(spark, [], schema)
        model = PCA(k=COMPONENTS, inputCol="point", outputCol="projected").fit(
            audience.users
        )
        coordinates = model.transform(audience.users).select(
            "user_id", vector_to_array(F.col("projected")).alias("coordinates")
        )
        Warehouse(spark, warehouse_dir).table(USER_COORDINATES).replace(coordinates)
    components = zip(
        model.explainedVariance.tolist(), model.pc.toArray().T.tolist(), strict=True
    )
    rows = [
        (component, variance_ratio, dict(zip(USER_FEATURES, loadings, strict=True)))
        for component, (variance_ratio, loadings) in enumerate(components, 1)
    ]
    return create_local_dataframe(spark, rows, schema)
