import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from earshot import jobs
from earshot.functions.keys import in_holdout
from earshot.ml import collaborative, content, recommendations, scoring, search
from earshot.ml.collaborative import RatingModel, TrainingConfig
from earshot.ml.content import recommend_by_content
from earshot.ml.registry import ModelRegistry
from earshot.ml.search import TILE_WEIGHTS
from earshot.ml.term_weights import read_podcast_corpus
from earshot.session import create_local_dataframe, materialize
from earshot.sources.raw import read_table
from earshot.sources.warehouse import Warehouse
from earshot.sql_twins import build_equivalent_sql
from tests.brute_force import is_held_out, md5
from tests.comparing import (
    assert_same_rows,
    collect_by_key,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)
from tests.datasets import at, create_raw_df

RATINGS_SCHEMA = "user_id string, podcast_id string, rating double"


def table(name, source):
    return run_sql(build_equivalent_sql(name), source).to_pandas()


def collect_ranked_lists(df, score_col="confidence_score"):
    """Collect each user's (podcast, score) pairs by rank, asserting consecutive ranks from 1."""
    lists = {}
    for user, rank, podcast, score in collect_sorted_tuples(
        df, "user_id", "rank", "podcast_id", score_col
    ):
        lists.setdefault(user, []).append((podcast, score))
        assert rank == len(lists[user])
    return lists


def assert_top_ten(lists, scores: pd.DataFrame):
    """Assert that each user's list contains their ten highest-scoring eligible podcasts.

    ``scores`` is a user-by-podcast matrix with NaN for ineligible podcasts.
    """
    scores = scores.dropna(how="all")
    assert set(lists) == set(scores.index)
    actual_total = optimal_total = 0
    for user, row in scores.iterrows():
        podcasts, actual = map(list, zip(*lists[user], strict=True))
        assert len(set(podcasts)) == len(podcasts) == min(10, row.count())
        assert (
            actual == pytest.approx(list(row[podcasts]))
            and actual == sorted(actual)[::-1]
        )
        actual_total = actual_total + sum(actual)
        optimal_total = optimal_total + row.nlargest(10).sum()
    assert actual_total >= optimal_total - 1e-6


def compute_cosine_similarities(source, ratings: pd.DataFrame):
    weights = table("podcast_term_weights", source)
    vectors = weights.pivot(index="podcast_id", columns="term", values="weight").fillna(
        0
    )
    rated = ratings.pivot(index="user_id", columns="podcast_id", values="rating")
    rated = rated.reindex(columns=vectors.index)
    profiles = (rated > 0.5).astype(float) @ vectors
    profiles = profiles.div(np.linalg.norm(profiles, axis=1), axis=0)
    return (profiles @ vectors.T).where(rated.isna())


@pytest.fixture(scope="module")
def collaborative_lists(spark, rough):
    return collect_ranked_lists(jobs.collaborative_recommendations(spark, rough))


@pytest.fixture(scope="module")
def content_lists(spark, rough):
    return collect_ranked_lists(jobs.content_recommendations(spark, rough))


@pytest.fixture(scope="module")
def two_camps(spark):
    """Return synthetic ratings and a trained model for two user groups with opposite preferences."""
    rng = np.random.default_rng(5)
    rows = [
        (
            f"u{user}",
            f"p{podcast}",
            0.3 + 0.5 * (user % 2 == podcast % 2) + podcast / 500,
        )
        for user in range(80)
        for podcast in range(60)
        if rng.random() < 0.3 or user == 0 or (user == 1 and podcast > 2)
    ]
    ratings = create_local_dataframe(spark, rows, RATINGS_SCHEMA)
    return ratings, RatingModel.train(ratings, TrainingConfig(factors=4))


def test_model_learns_group_preferences(two_camps):
    ratings, model = two_camps
    recommended = collect_sorted_tuples(
        model.recommend(ratings, 10), "user_id", "podcast_id"
    )
    same_group = [
        int(user[1:]) % 2 == int(podcast[1:]) % 2 for user, podcast in recommended
    ]
    assert np.mean(same_group) > 0.95


def predict_ratings(model, ratings):
    users = model.users.toPandas()
    podcasts = model.podcasts.toPandas()
    scores = (
        np.stack(users.user_factors) @ np.stack(podcasts.podcast_factors).T + model.mean
    )
    scores += np.add.outer(users.user_bias.to_numpy(), podcasts.podcast_bias.to_numpy())
    scores = pd.DataFrame(scores.clip(0, 1), users.user_id, podcasts.podcast_id)
    rated = ratings.toPandas().pivot(
        index="user_id", columns="podcast_id", values="rating"
    )
    return scores.where(rated.reindex_like(scores).isna())


def create_random_model(spark, users: int, podcasts: int, length: float):
    """Return five ratings per user and a model with random biases and factors of norm ``length``."""
    rng = np.random.default_rng(6)

    def create_factors_df(entity: str, size: int):
        factors = rng.normal(size=(size, 16))
        factors *= length / np.linalg.norm(factors, axis=1, keepdims=True)
        rows = [
            (f"{entity}{n}", rng.normal(0, 0.05), list(vector))
            for n, vector in enumerate(factors)
        ]
        schema = (
            f"{entity}_id string, {entity}_bias double, {entity}_factors array<double>"
        )
        return create_local_dataframe(spark, rows, schema)

    rated = ((user, rng.choice(podcasts, 5, replace=False)) for user in range(users))
    ratings = [
        (f"user{user}", f"podcast{n}", 0.5) for user, indices in rated for n in indices
    ]
    model = RatingModel(
        0.3, create_factors_df("user", users), create_factors_df("podcast", podcasts)
    )
    return create_local_dataframe(spark, ratings, RATINGS_SCHEMA), model


def test_search_is_exact_with_small_cells(two_camps):
    ratings, model = two_camps
    lists = collect_ranked_lists(model.recommend(ratings, 10, tile_weights=250))
    assert_top_ten(lists, predict_ratings(model, ratings))
    assert "u0" not in lists and len(lists["u1"]) <= 3


def test_default_search_is_exact_with_large_catalog_and_large_factor_norms(spark):
    ratings, model = create_random_model(spark, users=300, podcasts=12_000, length=0.6)
    assert_top_ten(
        collect_ranked_lists(model.recommend(ratings, 10)),
        predict_ratings(model, ratings),
    )


def test_search_prunes_cells_that_cannot_improve_top_k(spark, monkeypatch):
    ratings, model = create_random_model(spark, users=100, podcasts=2000, length=0.06)
    original_cells_in_reach = search._cells_in_reach
    candidate_cells = []

    def spy_cells_in_reach(*args):
        candidate_cells.append(original_cells_in_reach(*args))
        return candidate_cells[-1]

    monkeypatch.setattr(search, "_cells_in_reach", spy_cells_in_reach)
    forty_cell_result = model.recommend(ratings, 10, tile_weights=3250)
    assert_top_ten(
        collect_ranked_lists(forty_cell_result), predict_ratings(model, ratings)
    )
    assert candidate_cells[-1].count() <= 3 * 100


def test_collaborative_recommendations_are_unrated_and_above_average(
    collaborative_lists, rough
):
    ratings = table("listener_ratings", rough)
    means = ratings.groupby("podcast_id").rating.mean()
    for user, rated in ratings.groupby("user_id").podcast_id:
        recommended = {podcast for podcast, _ in collaborative_lists.get(user, [])}
        assert len(recommended - set(rated)) == min(10, len(means) - len(rated))
    recommended = [pair for pairs in collaborative_lists.values() for pair in pairs]
    assert all(0 <= score <= 1 for _, score in recommended)
    assert means[[podcast for podcast, _ in recommended]].mean() > means.mean()


def test_tenant_model_is_reused_until_expired_or_retrained(
    spark, warehouse_dir, monkeypatch
):
    listens = [("mine", "a", "p"), ("mine", "b", "q"), ("theirs", "a", "r")]
    rows = [
        dict(zip(("tenant_id", "user_id", "podcast_id"), row, strict=True))
        for row in listens
    ]
    events = create_raw_df(spark, "listening_events", rows, completion_percentage=60.0)
    source = {"listening_events": events}
    registry = ModelRegistry(
        Warehouse(spark, warehouse_dir), "collaborative/tenant-mine"
    )

    def run_and_get_version(**options):
        result = jobs.collaborative_recommendations(
            spark, source, warehouse_dir, tenant="mine", **options
        )
        assert collect_sorted_tuples(result, "user_id", "podcast_id") == [
            ("a", "q"),
            ("b", "p"),
        ]
        return registry.latest().version

    assert [
        run_and_get_version(),
        run_and_get_version(),
        run_and_get_version(retrain=True),
    ] == [1, 1, 2]
    monkeypatch.setattr(collaborative, "MAX_MODEL_AGE", timedelta(0))
    assert run_and_get_version() == 3


def test_holdout_rmse_beats_mean_baseline(spark, medium):
    ratings = table("listener_ratings", medium)
    holdout_mask = (
        (ratings.user_id + "-" + ratings.podcast_id).map(md5).map(is_held_out)
    )
    training = ratings[~holdout_mask]
    result = jobs.collaborative_rating_validation(spark, medium).toPandas()
    is_warm = result.user_id.isin(training.user_id) & result.podcast_id.isin(
        training.podcast_id
    )
    assert len(result) == holdout_mask.sum() and not is_warm.all()
    assert (result.is_cold == ~is_warm).all() and (
        result.predicted_rating.notna() == is_warm
    ).all()
    warm = result[is_warm]
    error = warm.predicted_rating - warm.rating
    baseline_error = training.rating.mean() - warm.rating
    assert (error**2).mean() ** 0.5 < 0.85 * (baseline_error**2).mean() ** 0.5


def with_modified_progress(spark, source, condition):
    """Return the source tables with completion divided by 3 for events matching ``condition``."""
    tables = {
        n: read_table(spark, source, n)
        for n in ("listening_events", "rss_feeds", "rss_episodes")
    }
    progress = F.col("completion_percentage")
    modified = F.when(condition, progress / 3).otherwise(progress)
    return tables | {
        "listening_events": tables["listening_events"].withColumn(
            "completion_percentage", modified
        )
    }


def test_holdout_ratings_do_not_leak_into_training(spark, rough):
    modified = with_modified_progress(
        spark, rough, in_holdout(F.md5(F.concat_ws("-", "user_id", "podcast_id")))
    )
    before, after = (
        jobs.collaborative_rating_validation(spark, source)
        for source in (rough, modified)
    )
    assert_same_rows(
        collect_dicts(before.drop("rating")), collect_dicts(after.drop("rating"))
    )


def test_ranking_metrics_match_recomputed_values(spark, rough, warehouse_dir):
    ratings = table("listener_ratings", rough)
    holdout_mask = (
        (ratings.user_id + "-" + ratings.podcast_id).map(md5).map(is_held_out)
    )
    relevant, train_items = (
        split.groupby("user_id").podcast_id.agg(set)
        for split in (ratings[holdout_mask], ratings[~holdout_mask])
    )
    catalog = set(ratings[~holdout_mask].podcast_id)
    rows = collect_by_key(
        jobs.recommendation_evaluation(spark, rough, warehouse_dir), "user_id"
    )
    assert set(rows) == set(relevant.index) & set(train_items.index)
    recommended = {podcast for row in rows.values() for podcast in row["recommended"]}
    coverage = len(recommended) / len(catalog)
    for user, row in rows.items():
        candidates = catalog - train_items[user]
        assert len(row["recommended"]) == min(10, len(candidates))
        assert len(candidates & set(row["recommended"])) == len(row["recommended"])
        hits = [
            n
            for n, podcast in enumerate(row["recommended"])
            if podcast in relevant[user]
        ]
        dcg, ideal_dcg = (
            sum(1 / math.log2(n + 2) for n in positions)
            for positions in (hits, range(min(10, len(relevant[user]))))
        )
        assert row["relevant"] == sorted(relevant[user])
        assert list(row.values())[3:] == pytest.approx(
            [len(hits) / 10, len(hits) / len(relevant[user]), dcg / ideal_dcg, coverage]
        )
    (quality,) = collect_dicts(
        Warehouse(spark, warehouse_dir).read("artifacts", "recommendation_quality")
    )
    assert quality["recall_at_10"] == pytest.approx(
        np.mean([r["recall_at_10"] for r in rows.values()])
    )
    assert quality["meets_precision_goal"] is False


def test_content_recommendations_are_independent_of_cell_size(
    spark, rough, content_lists
):
    ratings = materialize(jobs.listener_ratings(spark, rough), "ratings")
    lists = collect_ranked_lists(
        recommend_by_content(read_podcast_corpus(spark, rough), ratings, 10, 1000)
    )
    assert lists == {
        user: get_expected_top_ten(dict(pairs)) for user, pairs in content_lists.items()
    }


@pytest.mark.parametrize("tile_weights", [TILE_WEIGHTS, 150])
def test_returns_fewer_than_k_only_when_candidates_are_exhausted(spark, tile_weights):
    texts = {f"f{n:02}": "talk " + "news " * n for n in range(30)}
    feeds = [{"feed_url": url, "title": text} for url, text in texts.items()]
    feeds_df = create_raw_df(
        spark, "rss_feeds", feeds, ingestion_timestamp=at("2025-03-01")
    )
    source = {"rss_feeds": feeds_df}
    unrated = {md5("f11"), md5("f17")}
    rows = [("fan", md5(url), 1.0) for url in texts if md5(url) not in unrated]
    ratings = create_local_dataframe(
        spark,
        [*rows, ("new", md5("f00"), 1.0), ("bored", md5("f00"), 0.5)],
        RATINGS_SCHEMA,
    )
    corpus = read_podcast_corpus(spark, source)
    lists = collect_ranked_lists(
        recommend_by_content(corpus, ratings, 10, tile_weights)
    )
    assert {user: len(pairs) for user, pairs in lists.items()} == {"fan": 2, "new": 10}
    assert {podcast for podcast, _ in lists["fan"]} == unrated


def get_expected_top_ten(scores: dict):
    ranked = sorted(scores, key=lambda podcast: (-scores[podcast], podcast))
    return [(podcast, pytest.approx(scores[podcast])) for podcast in ranked[:10]]


def test_hybrid_takes_top_five_collaborative_and_fills_from_content(
    spark, rough, collaborative_lists, content_lists, warehouse_dir
):
    expected = {}
    for user in collaborative_lists | content_lists:
        selected = dict(collaborative_lists.get(user, [])[:5])
        candidates = [
            pair for pair in content_lists.get(user, []) if pair[0] not in selected
        ]
        expected[user] = get_expected_top_ten(
            selected | dict(candidates[: 10 - len(selected)])
        )
    assert (
        collect_ranked_lists(jobs.hybrid_recommendations(spark, rough, warehouse_dir))
        == expected
    )
    stored = Warehouse(spark, warehouse_dir).read("gold", "hybrid_recommendations")
    assert (
        stored.select("recommendation_type", "reason").dropna().distinct().count() == 2
    )


def test_blended_score_is_weighted_sum_of_collaborative_and_content(
    spark, rough, collaborative_lists, content_lists, no_broadcasts
):
    expected = {}
    for user in collaborative_lists | content_lists:
        cf_scores, content_scores = (
            dict(lists.get(user, [])) for lists in (collaborative_lists, content_lists)
        )
        expected[user] = get_expected_top_ten(
            {
                p: 0.25 * cf_scores.get(p, 0) + 0.75 * content_scores.get(p, 0)
                for p in cf_scores | content_scores
            }
        )
    blended = jobs.blended_recommendations(spark, rough, collaborative_weight=0.25)
    assert collect_ranked_lists(blended, "blended_score") == expected


@pytest.mark.parametrize(
    "job",
    [
        jobs.hybrid_recommendations,
        jobs.recommendation_evaluation,
        jobs.podcast_appeal_model,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).count() == 0


def test_appeal_model_ranks_holdout_positives_above_negatives(spark, medium):
    result = jobs.podcast_appeal_model(spark, medium).toPandas()
    counts_sql = f"""
        SELECT podcast_id, count(*) FILTER (completion_percentage > 0) AS example_count,
               count(*) FILTER (completion_percentage > 50) AS liked_count
        FROM ({build_equivalent_sql("dim_podcast")}) LEFT JOIN listening_events USING (podcast_id) GROUP BY 1
    """
    expected = run_sql(counts_sql, medium)
    assert_same_rows(
        result[expected.column_names].to_dict("records"), expected.to_pylist()
    )
    assert result.appeal_score.between(0, 1).all()
    assert (result.is_holdout == result.podcast_id.map(is_held_out)).all()

    holdout = result[result.is_holdout]
    pair_counts = np.outer(
        holdout.liked_count, holdout.example_count - holdout.liked_count
    )
    margins = np.subtract.outer(*[holdout.appeal_score.to_numpy()] * 2)
    assert pair_counts[margins > 0].sum() > 1.2 * pair_counts[margins < 0].sum()


def test_holdout_events_do_not_leak_into_appeal_model(spark, rough):
    modified = with_modified_progress(spark, rough, in_holdout("podcast_id"))
    before, after = (
        collect_dicts(
            jobs.podcast_appeal_model(spark, source).select(
                "podcast_id", "appeal_score"
            )
        )
        for source in (rough, modified)
    )
    assert_same_rows(before, after)


def test_term_weights_respect_stop_words_and_vocabulary_size(
    spark, tiny, warehouse_dir
):
    jobs.podcast_term_weights(
        spark, tiny, warehouse_dir, stop_words=[], vocabulary_size=3
    )
    vocabulary = collect_by_key(
        Warehouse(spark, warehouse_dir).read("gold", "podcast_vocabulary"), "term"
    )
    assert len(vocabulary) == 3 and vocabulary["the"]["document_count"] > 1


def test_cold_start_users_fall_back_to_popular_podcasts(spark):
    listens = [
        ("mine", "a", "p", 60.0),
        ("mine", "b", "q", 60.0),
        ("mine", "c", "q", 60.0),
        *[("mine", "newcomer", None, None)] * 2,
        ("another", "newcomer", None, None),
    ]
    columns = ("tenant_id", "user_id", "podcast_id", "completion_percentage")
    events = [dict(zip(columns, listen, strict=True)) for listen in listens]
    source = {
        "listening_events": create_raw_df(spark, "listening_events", events),
        "rss_feeds": create_raw_df(spark, "rss_feeds", []),
    }
    served = jobs.served_recommendations(spark, source)
    assert collect_sorted_tuples(
        served, "user_id", "rank", "podcast_id", "recommendation_type"
    ) == [
        ("a", 1, "q", "collaborative"),
        ("b", 1, "p", "collaborative"),
        ("c", 1, "p", "collaborative"),
        ("newcomer", 1, "q", "fallback"),
        ("newcomer", 2, "p", "fallback"),
    ]


def test_search_scans_few_cells_with_moderate_factor_norms(spark, monkeypatch):
    ratings, model = create_random_model(spark, users=100, podcasts=2000, length=0.15)
    original_cells_in_reach = search._cells_in_reach
    candidate_cells = []

    def spy_cells_in_reach(*args):
        candidate_cells.append(original_cells_in_reach(*args))
        return candidate_cells[-1]

    monkeypatch.setattr(search, "_cells_in_reach", spy_cells_in_reach)
    lists = collect_ranked_lists(model.recommend(ratings, 10, tile_weights=3250))
    assert_top_ten(lists, predict_ratings(model, ratings))
    assert candidate_cells[-1].count() <= 150


def with_row_counter(df, accumulator):
    """Wrap ``df`` so that each evaluation adds its row count to ``accumulator``."""

    def count_rows(batches):
        for batch in batches:
            accumulator.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def test_hybrid_computes_collaborative_recommendations_once(spark):
    schema = "user_id string, rank int, podcast_id string, confidence_score double"
    collaborative_df, content_df = (
        create_local_dataframe(spark, [("u", 1, podcast, 0.5)], schema)
        for podcast in "pq"
    )
    row_counter = spark.sparkContext.accumulator(0)
    lists = recommendations.build_hybrid_recommendations(
        with_row_counter(collaborative_df, row_counter), content_df, 10
    )
    assert (
        collect_ranked_lists(lists) == {"u": [("p", 0.5), ("q", 0.5)]}
        and row_counter.value == 1
    )


def test_blending_avoids_dense_matrix_over_full_vocabulary(spark, tiny, monkeypatch):
    original_dense = scoring._dense

    def dense_with_column_limit(vectors, terms):
        if len(terms) > 128:
            raise MemoryError(f"a matrix of {len(terms)} columns")
        return original_dense(vectors, terms)

    monkeypatch.setattr(scoring, "_dense", dense_with_column_limit)
    assert (
        jobs.blended_recommendations(spark, tiny).dropna(subset="content_score").count()
        > 0
    )


def test_user_profiles_do_not_shuffle_exploded_weights(spark):
    rows = [("p", [0, 1], [1.0, 4.0]), ("q", [0], [2.0]), ("r", [2], [1.0])]
    vectors = create_local_dataframe(
        spark, rows, "podcast_id string, terms array<int>, weights array<double>"
    )
    ratings = create_local_dataframe(
        spark, [("u", "p", 0.9), ("u", "q", 0.6), ("u", "r", 0.5)], RATINGS_SCHEMA
    )
    profiles = content._build_user_profiles(ratings, vectors)
    plan = profiles._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.partition("Generate")[0]
    assert collect_dicts(profiles) == [
        {"user_id": "u", "terms": [0, 1], "weights": [0.6, 0.8]}
    ]


def test_evaluation_computes_recommendations_once(spark, tiny, monkeypatch):
    recommend = RatingModel.recommend
    row_counter = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        RatingModel,
        "recommend",
        lambda *args: with_row_counter(recommend(*args), row_counter),
    )
    users = collect_dicts(jobs.recommendation_evaluation(spark, tiny))
    assert row_counter.value == sum(len(user["recommended"]) for user in users) > 0


def test_search_bounds_hold_across_factor_magnitudes(spark):
    # Synthetic factors: only the user with a large positive factor prefers the last cell's podcasts.
    user_rows = [
        ("none", [0.0]),
        ("faint", [1e-6]),
        ("strong", [3.0]),
        ("averse", [-2.9]),
    ]
    podcast_rows = [(f"p{n:02}", -n / 100, [n / 200]) for n in range(40)]
    users = create_local_dataframe(
        spark, user_rows, "user_id string, factors array<double>"
    )
    podcasts = create_local_dataframe(
        spark, podcast_rows, "podcast_id string, bias double, factors array<double>"
    )
    ratings = create_local_dataframe(
        spark, [("strong", "p39", 1.0), ("none", "p00", 1.0)], RATINGS_SCHEMA
    )
    result = search.recommend_unrated(users, podcasts, ratings, 1, tile_weights=200)
    expected = {"none": "p01", "faint": "p00", "strong": "p38", "averse": "p00"}
    assert dict(collect_sorted_tuples(result, "user_id", "podcast_id")) == expected


def test_evaluation_splits_ratings_once(spark, tiny, monkeypatch):
    split = recommendations.split_ratings
    row_counter = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        recommendations,
        "split_ratings",
        lambda df: [with_row_counter(p, row_counter) for p in split(df)],
    )
    assert jobs.recommendation_evaluation(spark, tiny).count() > 0
    assert row_counter.value == jobs.listener_ratings(spark, tiny).count()


def test_search_scans_ratings_once(spark):
    user_rows = [("u", [1.0])]
    podcast_rows = [("p", 0.0, [2.0]), ("q", 0.0, [1.0])]
    users = create_local_dataframe(
        spark, user_rows, "user_id string, factors array<double>"
    )
    podcasts = create_local_dataframe(
        spark, podcast_rows, "podcast_id string, bias double, factors array<double>"
    )
    row_counter = spark.sparkContext.accumulator(0)
    ratings = with_row_counter(
        create_local_dataframe(spark, [("u", "p", 1.0)], RATINGS_SCHEMA), row_counter
    )
    result = search.recommend_unrated(users, podcasts, ratings, 1)
    assert (
        collect_sorted_tuples(result, "user_id", "podcast_id") == [("u", "q")]
        and row_counter.value == 1
    )
