import re

import numpy as np
import pyarrow as pa
import pytest

from earshot import jobs
from earshot.ml import content, scoring
from earshot.ml.content import recommend_by_content
from earshot.ml.term_search import TERM_TILE_WEIGHTS, recommend_unrated_by_terms
from earshot.ml.term_weights import read_podcast_corpus
from earshot.session import create_local_dataframe
from tests.comparing import collect_by_key, collect_sorted_tuples


@pytest.mark.parametrize("tile_weights", [TERM_TILE_WEIGHTS, 4000])
def test_top_n_matches_brute_force_with_common_and_rare_terms(spark, tile_weights):
    # Synthetic vectors with small integer weights, so that many scores tie.
    rng = np.random.default_rng(7)
    frequency = 0.8 / np.arange(1, 201)
    user_vectors, item_vectors = (
        rng.integers(1, 4, (size, 200)) * (rng.random((size, 200)) < frequency)
        for size in (40, 300)
    )
    is_rated = rng.random((40, 300)) < 0.1
    is_rated[0], is_rated[1, 3:], user_vectors[2] = True, True, 0

    def create_vector_df(id_col: str, matrix: np.ndarray):
        rows = [
            (f"{i:03}", np.flatnonzero(v), v[v > 0] * 1.0) for i, v in enumerate(matrix)
        ]
        return create_local_dataframe(
            spark, rows, f"{id_col} string, terms array<long>, weights array<double>"
        )

    pairs = [(f"{user:03}", f"{podcast:03}") for user, podcast in np.argwhere(is_rated)]
    ratings_df = create_local_dataframe(
        spark, [*pairs, ("002", "gone")], "user_id string, podcast_id string"
    )
    users_df = create_vector_df("user_id", user_vectors)
    podcasts_df = create_vector_df("podcast_id", item_vectors)
    recommendations_df = recommend_unrated_by_terms(
        users_df, podcasts_df, ratings_df, 10, tile_weights
    )

    expected = []
    for user, scores in enumerate(user_vectors @ item_vectors.T):
        top_items = [
            i for i in np.argsort(-scores, kind="stable") if not is_rated[user, i]
        ][:10]
        expected += [
            (f"{user:03}", rank, f"{i:03}", scores[i])
            for rank, i in enumerate(top_items, 1)
        ]
    assert (
        collect_sorted_tuples(
            recommendations_df, "user_id", "rank", "podcast_id", "score"
        )
        == expected
    )


def test_profiles_are_partitioned_into_tiles_with_single_shuffle(
    spark, tiny, no_broadcasts
):
    ratings_df = jobs.listener_ratings(spark, tiny)
    recommendations_df = recommend_by_content(
        read_podcast_corpus(spark, tiny), ratings_df, 10
    )
    plan = recommendations_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Join|hashpartitioning\(tile", plan)


def assert_exact_tile(
    user_vectors: np.ndarray, item_vectors: np.ndarray, is_rated: np.ndarray, n: int
):
    def create_vector_table(id_col: str, matrix: np.ndarray):
        return pa.table(
            {
                id_col: [f"{i:04}" for i in range(len(matrix))],
                "terms": [np.flatnonzero(vector) for vector in matrix],
                "weights": [vector[vector != 0] for vector in matrix],
            }
        )

    users = create_vector_table("user_id", user_vectors)
    items = create_vector_table("item", item_vectors)
    user_idx, item_idx = np.nonzero(is_rated)
    rated_pairs = pa.table(
        {
            "user_id": users["user_id"].take(user_idx),
            "item": items["item"].take(item_idx),
        }
    )
    users_and_ratings = pa.concat_tables(
        [users, rated_pairs], promote_options="default"
    )
    actual = scoring.top_n_items_sparse(users_and_ratings, items, n).to_pylist()

    expected = {}
    for user, scores in enumerate(
        (user_vectors @ item_vectors.T).round(scoring.SCORE_DECIMALS)
    ):
        order = np.argsort(-scores, kind="stable")
        expected |= {(user, i): scores[i] for i in order[~is_rated[user, order]][:n]}
    scores = {(int(row["user_id"]), int(row["item"])): row["score"] for row in actual}
    assert len(actual) == len(expected) and scores == pytest.approx(expected, abs=1e-11)


def generate_sparse_vectors(rng: np.random.Generator, size: int) -> np.ndarray:
    """Generate L2-normalized sparse vectors with between 1 and 400 nonzero terms."""
    frequency = rng.pareto(1.0, (size, 1)) / np.sqrt(np.arange(1, 401))
    vectors = rng.random((size, 400)) * (rng.random((size, 400)) < frequency)
    vectors[:, 0] += 0.1
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_bound_pruning_avoids_exhaustive_scoring(monkeypatch):
    original_score_rows = scoring._score_rows
    fully_scored_counts = []

    def score_rows_spy(user_vectors, items):
        fully_scored_counts.append(len(user_vectors))
        return original_score_rows(user_vectors, items)

    monkeypatch.setattr(scoring, "_score_rows", score_rows_spy)
    rng = np.random.default_rng(8)
    user_vectors, item_vectors = generate_sparse_vectors(
        rng, 600
    ), generate_sparse_vectors(rng, 9001)
    user_vectors, is_rated = (
        user_vectors[(user_vectors > 0).sum(axis=1) < 60],
        rng.random((600, 9001)) < 0.02,
    )
    assert_exact_tile(user_vectors, item_vectors, is_rated[: len(user_vectors)], 10)
    assert sum(fully_scored_counts) == 0


@pytest.mark.parametrize("n", [1, 10])
@pytest.mark.parametrize("signs", [[1], [1, 1, -1]])
def test_bound_pruning_is_exact_for_duplicate_and_edge_case_vectors(n, signs):
    rng = np.random.default_rng(9)
    user_vectors, item_vectors = (
        generate_sparse_vectors(rng, size) * rng.choice(signs, (size, 400))
        for size in (300, 1003)
    )
    item_vectors[500:900], item_vectors[900:915], item_vectors[3] = (
        item_vectors[0],
        item_vectors[1],
        0,
    )
    user_vectors[:100], user_vectors[100], user_vectors[101] = (
        item_vectors[:100],
        1e-13 * item_vectors[7],
        50 * item_vectors[7],
    )
    is_rated = rng.random((300, 1003)) < 0.1
    is_rated[5], is_rated[6, 4:], is_rated[299, :-12] = True, True, True
    assert_exact_tile(user_vectors, item_vectors, is_rated, n)


def test_profiles_are_summed_across_batches_without_grouping(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    item_vectors = generate_sparse_vectors(np.random.default_rng(10), 12)
    liked_items = {"all": range(12), "one": [3], "two": [3, 4], None: [0, 5]}
    rows = [(f"p{i}", np.flatnonzero(v), v[v > 0]) for i, v in enumerate(item_vectors)]
    vectors_df = create_local_dataframe(
        spark, rows, "podcast_id string, terms array<int>, weights array<double>"
    )
    rating_rows = [
        (user, f"p{i}", 1.0) for user in liked_items for i in liked_items[user]
    ]
    ratings_df = create_local_dataframe(
        spark, rating_rows, "user_id string, podcast_id string, rating double"
    )
    profiles_df = content._build_user_profiles(ratings_df, vectors_df)
    assert (
        "Aggregate" not in profiles_df._jdf.queryExecution().executedPlan().toString()
    )
    assert profiles_df.count() == len(liked_items)
    for user, profile in collect_by_key(profiles_df, "user_id").items():
        vector_sum = item_vectors[liked_items[user]].sum(axis=0)
        assert profile["terms"] == list(np.flatnonzero(vector_sum))
        assert profile["weights"] == pytest.approx(
            vector_sum[vector_sum > 0] / np.linalg.norm(vector_sum)
        )
