import numpy as np
import pytest

from earshot import jobs
from earshot.ml.personas import match_persona
from earshot.ml.user_features import USER_FEATURES
from earshot.sources.warehouse import Warehouse
from earshot.sql_twins import build_equivalent_sql
from tests.comparing import (
    assert_same_rows,
    collect_by_key,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)
from tests.datasets import at, create_raw_df


@pytest.fixture(scope="module")
def features(rough):
    table = run_sql(build_equivalent_sql("user_features"), rough).to_pandas()
    return table.set_index("user_id").sort_index()[list(USER_FEATURES)]


@pytest.fixture(scope="module")
def points(features):
    return ((features - features.mean()) / features.std(ddof=0)).fillna(0).to_numpy()


@pytest.fixture(scope="module")
def assignments(spark, rough):
    return (
        jobs.user_segmentation(spark, rough)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )


def create_listener_tables(spark, minutes_per_user):
    events = [
        {"user_id": f"u{n}", "listening_duration_minutes": minutes}
        for n, minutes in enumerate(minutes_per_user)
    ]
    defaults = {
        "episode_id": "e",
        "completion_percentage": 0.1,
        "event_timestamp": at("2025-06-02"),
    }
    return {
        "listening_events": create_raw_df(
            spark, "listening_events", events, **defaults
        ),
        "rss_feeds": create_raw_df(spark, "rss_feeds", []),
    }


def test_users_are_assigned_to_nearest_centroid(assignments, features, points):
    assert list(assignments.index) == list(features.index)
    labels = assignments.segment_id.to_numpy()
    centroids = np.array(
        [points[labels == label].mean(0) for label in range(labels.max() + 1)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), labels]
    assert assignments.distance_to_center.to_numpy() == pytest.approx(
        assigned_distances
    )
    assert (distances.argmin(1) == labels).mean() >= 0.95


def test_chosen_k_metrics_match_segmentation(
    spark, rough, assignments, points, settings
):
    settings({"spark.sql.shuffle.partitions": "3"})
    rows = collect_by_key(jobs.segment_count_selection(spark, rough), "k")
    (chosen,) = (row for row in rows.values() if row["is_chosen"])
    assert sorted(rows) == list(range(2, 11))
    assert 0 < rows[10]["inertia"] < rows[2]["inertia"] < points.size
    assert chosen["silhouette"] == max(row["silhouette"] for row in rows.values())
    assert chosen["inertia"] == pytest.approx((assignments.distance_to_center**2).sum())

    labels = assignments.segment_id.to_numpy()
    squared_distances = ((points[:, None] - points) ** 2).sum(2)
    silhouettes = []
    for row, label in zip(squared_distances, labels, strict=True):
        peer_count = (labels == label).sum() - 1
        intra_dist = row[labels == label].sum() / max(peer_count, 1)
        inter_dist = min(
            row[labels == other].mean()
            for other in range(chosen["k"])
            if other != label
        )
        silhouettes.append(
            (inter_dist - intra_dist) / max(inter_dist, intra_dist) if peer_count else 0
        )
    assert chosen["silhouette"] == pytest.approx(np.mean(silhouettes))


def test_segment_profiles_aggregate_member_features(
    spark, rough, assignments, features, warehouse_dir
):
    profiles = collect_by_key(
        jobs.segment_profiles(spark, rough, warehouse_dir), "segment_id"
    )
    assert set(profiles) == set(assignments.segment_id)
    for segment_id, members in assignments.groupby("segment_id"):
        profile = profiles[segment_id]
        means = features.loc[members.index].mean()
        actual = dict(profile["characteristics"])
        assert actual == pytest.approx(means.to_dict())
        assert (
            profile["top_characteristics"]
            == sorted(actual, key=lambda n: (-actual[n], n))[:3]
        )
        assert actual["avg_episode_duration"] == actual["avg_session_duration"]
        assert profile["percentage"] == pytest.approx(
            100 * len(members) / len(features)
        )
        assert set(members.segment_name) == {
            profile["segment_name"],
            match_persona(means).name,
        }
        assert set(members.predicted_ltv) == {profile["ltv_estimate"]}
    stored = collect_dicts(Warehouse(spark, warehouse_dir).read("gold", "segments"))
    assert all(
        row["description"] and len(row["suggested_actions"]) == 4 for row in stored
    )
    for row in stored:
        persona = match_persona(dict(row["characteristics"]))
        assert (row["description"], tuple(row["suggested_actions"])) == persona[2:]


def test_user_profiles_respect_fixed_segment_count(spark, rough):
    profiles = jobs.user_profiles(spark, rough, segments=4)
    assert collect_sorted_tuples(profiles.select("segment_id").distinct()) == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]
    for query_name in ("user_churn_preferences", "user_features"):
        expected = run_sql(build_equivalent_sql(query_name), rough)
        assert_same_rows(
            collect_dicts(profiles.select(expected.column_names)), expected.to_pylist()
        )


@pytest.mark.parametrize(
    ("engagement", "breadth", "skip_rate", "name", "value"),
    [
        (0.8, 0.7, 0, "Power Listeners", 150),
        (0.8, 0.55, 0, "Focused Enthusiasts", 120),
        (0.5, 0.55, 1, "Casual Explorers", 80),
        (0.5, 0.5, 0, "Regular Listeners", 90),
        (0.25, 1, 0.75, "Selective Samplers", 30),
        (0.25, 1, 0.7, "Infrequent Users", 25),
    ],
)
def test_match_persona_returns_expected_name_and_ltv(
    engagement, breadth, skip_rate, name, value
):
    means = dict.fromkeys(USER_FEATURES, breadth) | {
        "listening_frequency": engagement,
        "avg_completion_rate": engagement,
        "sessions_per_day": 5 * engagement,
        "skip_rate": skip_rate,
    }
    assert match_persona(means)[:2] == (name, value)


def test_constant_features_have_zero_importance(spark):
    source = create_listener_tables(spark, [20.0] * 8 + [50.0] * 7)
    ranked = collect_sorted_tuples(
        jobs.segment_feature_importance(spark, source),
        "rank",
        "feature_name",
        "importance",
    )
    assert [rank for rank, _, _ in ranked] == list(range(1, 18))
    assert {name for _, name, importance in ranked if importance} == {
        "avg_session_duration",
        "avg_episode_duration",
    }
    assert sum(importance for _, _, importance in ranked[:2]) == pytest.approx(1)


def test_saved_model_preserves_segment_ids_and_assigns_new_users(spark, warehouse_dir):
    def get_segment_ids(minutes, **options):
        source = create_listener_tables(spark, minutes)
        result = jobs.user_segmentation(
            spark, source, warehouse_dir, segments=2, **options
        )
        users = collect_by_key(result, "user_id")
        return [users[f"u{n}"]["segment_id"] for n in range(len(minutes))]

    before = [20.0] * 8 + [50.0] * 4
    after = before + [48.0] * 9
    assert get_segment_ids(before) == [0] * 8 + [1] * 4
    assert get_segment_ids(after) == [0] * 8 + [1] * 13
    assert get_segment_ids(after, retrain=True) == [1] * 8 + [0] * 13


def test_segmentation_handles_small_and_zero_variance_inputs(spark):
    assert (
        jobs.user_segmentation(
            spark, create_listener_tables(spark, map(float, range(9)))
        ).count()
        == 0
    )
    identical_users = create_listener_tables(spark, [0.1] * 12)
    segmented = jobs.user_segmentation(spark, identical_users)
    assert (
        collect_sorted_tuples(segmented, "segment_id", "distance_to_center")
        == [(0, 0.0)] * 12
    )
    assert jobs.user_feature_components(spark, identical_users).count() == 0
    assert collect_sorted_tuples(
        jobs.segment_count_selection(
            spark, create_listener_tables(spark, [1.0, 2.0, 9.0])
        ),
        "k",
    ) == [(2,)]


def test_pca_components_are_covariance_eigenvectors(
    spark, rough, features, points, warehouse_dir
):
    rows = collect_by_key(
        jobs.user_feature_components(spark, rough, warehouse_dir), "component"
    )
    ratios = np.array([rows[n]["explained_variance_ratio"] for n in range(1, 11)])
    loadings = np.array(
        [[dict(rows[n]["loadings"])[f] for f in USER_FEATURES] for n in range(1, 11)]
    )
    covariance = np.cov(points.T) / np.trace(np.cov(points.T))
    assert ratios == pytest.approx(np.linalg.eigvalsh(covariance)[::-1][:10])
    assert loadings @ loadings.T == pytest.approx(np.eye(10), abs=1e-9)
    assert loadings @ covariance @ loadings.T == pytest.approx(
        np.diag(ratios), abs=1e-9
    )
    stored = collect_sorted_tuples(
        Warehouse(spark, warehouse_dir).read("gold", "user_coordinates")
    )
    assert np.array([coordinates for _, coordinates in stored]) == pytest.approx(
        points @ loadings.T
    )
