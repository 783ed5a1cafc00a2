from datetime import date, timedelta

import numpy as np
import pytest

from earshot import jobs
from earshot.ml.episode_features import EPISODE_FEATURES, LABEL_DEFAULTS
from earshot.ml.forecast import MODEL_NAME
from earshot.ml.registry import ModelRegistry
from earshot.sources.raw import read_table
from earshot.sources.warehouse import Warehouse
from earshot.sql_twins import build_equivalent_sql
from tests.brute_force import is_held_out, md5
from tests.comparing import collect_by_key, run_sql, collect_sorted_tuples
from tests.datasets import at, create_raw_df


def build_training_set(source):
    names = (
        "episode_training_set",
        "episode_text_features",
        "episode_history_features",
    )
    base_pdf, text_pdf, history_pdf = (
        run_sql(build_equivalent_sql(name), source).to_pandas() for name in names
    )
    return (
        base_pdf.merge(text_pdf).merge(history_pdf).set_index("episode_id").sort_index()
    )


def create_catalogue_tables(spark, episodes, performance_rows):
    defaults = {"feed_url": "f", "ingestion_timestamp": at("2025-06-30")}
    return {
        "rss_episodes": create_raw_df(spark, "rss_episodes", episodes, **defaults),
        "episode_performance": create_raw_df(
            spark, "episode_performance", performance_rows
        ),
    }


def test_history_features_cover_only_preceding_days(spark):
    today = date(2025, 6, 20)
    ages = {
        "self": 0,
        "same day": 0,
        "later": -1,
        "edge": 7,
        "past edge": 8,
        "blank": 1,
        "no row": 2,
    }
    episodes = [
        {"episode_id": n, "published_date": today - timedelta(age)}
        for n, age in ages.items()
    ]
    episodes.append(
        {"episode_id": "other", "feed_url": "g", "published_date": today - timedelta(1)}
    )
    downloads = {
        "self": 1,
        "same day": 2,
        "later": 4,
        "edge": 10,
        "past edge": 30,
        "blank": None,
        "other": 8,
    }
    source = create_catalogue_tables(
        spark,
        episodes,
        [{"episode_id": n, "downloads": d} for n, d in downloads.items()],
    )
    row = collect_by_key(jobs.episode_history_features(spark, source), "episode_id")[
        "self"
    ]
    assert (row["episodes_last_7d"], row["avg_downloads_last_7d"]) == (2, 10)
    assert (row["episodes_last_14d"], row["avg_downloads_last_14d"]) == (3, 20)
    assert row["avg_completion_last_90d"] == 0


def test_stored_training_table_has_all_features(spark, tiny, warehouse_dir):
    jobs.episode_training_set(spark, tiny, warehouse_dir)
    stored = (
        Warehouse(spark, warehouse_dir).read("gold", "episode_training_set").toPandas()
    )
    stored = stored.set_index("episode_id").sort_index()
    assert stored.shape[1] == 35 + 4
    assert stored.to_numpy() == pytest.approx(
        build_training_set(tiny)[stored.columns].to_numpy()
    )


def test_forecast_beats_mean_baseline_on_holdout_set(spark, medium, warehouse_dir):
    forecast = jobs.episode_performance_forecast(
        spark, medium, warehouse_dir
    ).toPandas()
    forecast = forecast.set_index("episode_id").sort_index()
    ground_truth = build_training_set(medium)
    held_out = np.array(
        [is_held_out(md5(episode_id)) for episode_id in ground_truth.index]
    )
    assert list(forecast.index) == list(ground_truth.index) and list(
        forecast.is_holdout
    ) == list(held_out)
    assert forecast.notna().all(axis=None) and (forecast.predicted_downloads >= 0).all()
    assert (
        forecast.filter(regex="completion|_score|_rating").stack().between(0, 1).all()
    )
    assert np.allclose(forecast.downloads_upper, 1.2 * forecast.predicted_downloads)
    assert (
        (forecast.rating_label == "Excellent") == (forecast.predicted_rating > 0.8)
    ).all()

    report = collect_by_key(
        jobs.forecast_evaluation(spark, medium, warehouse_dir), "target"
    )
    assert (
        ModelRegistry(Warehouse(spark, warehouse_dir), MODEL_NAME).latest().version == 1
    )
    for label in LABEL_DEFAULTS:
        actual = ground_truth[label][held_out]
        error = forecast[f"predicted_{label}"][held_out] - actual
        r2 = 1 - (error**2).mean() / actual.var(ddof=0)
        assert report[label] == pytest.approx(
            {
                "target": label,
                "train_rows": (~held_out).sum(),
                "holdout_rows": held_out.sum(),
                "baseline_mae": (actual - ground_truth[label][~held_out].mean())
                .abs()
                .mean(),
                "mae": error.abs().mean(),
                "mse": (error**2).mean(),
                "rmse": (error**2).mean() ** 0.5,
                "r2": r2,
                "meets_r2_goal": bool(r2 >= 0.7),
            }
        )
        assert report[label]["mae"] < 0.9 * report[label]["baseline_mae"]


def test_episode_labels_do_not_leak_into_its_forecast(spark, rough, warehouse_dir):
    def run_forecast(performance_df):
        source = {
            "rss_episodes": episodes_df.unionByName(new_episode_df),
            "episode_performance": performance_df,
        }
        forecast_df = jobs.episode_performance_forecast(
            spark, source, warehouse_dir, retrain=True
        )
        return collect_by_key(forecast_df, "episode_id")[episode_id]

    episode_id = next(f"e{n}" for n in range(99) if is_held_out(md5(f"e{n}")))
    episodes_df, performance_df = (
        read_table(spark, rough, t) for t in ("rss_episodes", "episode_performance")
    )
    new_episode_df, outlier_df = create_catalogue_tables(
        spark,
        [{"episode_id": episode_id, "published_date": date(2025, 6, 30)}],
        [{"episode_id": episode_id, "downloads": 10**9, "rating": 1.0}],
    ).values()
    assert run_forecast(performance_df.unionByName(outlier_df)) == pytest.approx(
        run_forecast(performance_df)
    )
    assert (
        ModelRegistry(Warehouse(spark, warehouse_dir), MODEL_NAME).latest().version == 2
    )


@pytest.mark.parametrize("held_out", [True, False])
def test_single_episode_has_forecast_but_null_error_metrics(
    spark, held_out, warehouse_dir
):
    episode_id = next(
        f"e{n}" for n in range(99) if is_held_out(md5(f"e{n}")) == held_out
    )
    source = create_catalogue_tables(
        spark, [{"episode_id": episode_id, "published_date": date(2025, 1, 1)}], []
    )
    forecast = jobs.episode_performance_forecast(spark, source, warehouse_dir)
    assert collect_sorted_tuples(
        forecast, "predicted_downloads", "predicted_rating"
    ) == [(0, 0.5)]
    report = jobs.forecast_evaluation(spark, source, warehouse_dir)
    assert (
        collect_sorted_tuples(report, "baseline_mae", "mae", "meets_r2_goal")
        == [(None, None, False)] * 4
    )


def test_explanations_rank_features_by_absolute_z_score(spark, rough):
    features = build_training_set(rough)[list(EPISODE_FEATURES)]
    abs_z_scores = ((features - features.mean()) / features.std(ddof=0)).fillna(0).abs()
    shares = abs_z_scores.div(abs_z_scores.sum(axis=1), axis=0)
    actual = collect_sorted_tuples(jobs.forecast_explanations(spark, rough))
    assert actual == [
        (episode, rank, name, pytest.approx(row[name]))
        for episode, row in shares.to_dict("index").items()
        for rank, name in enumerate(
            sorted(row, key=lambda name: (-row[name], name))[:10], 1
        )
    ]


def test_scorecard_goals_respect_metric_direction(spark, tiny, warehouse_dir):
    scorecard = collect_by_key(
        jobs.model_scorecard(spark, tiny, warehouse_dir), "metric"
    )
    errors = collect_by_key(
        jobs.forecast_evaluation(spark, tiny, warehouse_dir), "target"
    )
    quality = (
        Warehouse(spark, warehouse_dir)
        .read("artifacts", "recommendation_quality")
        .first()
    )
    assert len(scorecard) == 10 and 0 < scorecard["silhouette"]["value"] < 1
    assert scorecard["recall_at_10"]["value"] == pytest.approx(quality.recall_at_10)
    assert scorecard["rating_mae"]["value"] == pytest.approx(errors["rating"]["mae"])
    assert scorecard["rating_mae"]["meets_goal"] == (errors["rating"]["mae"] <= 0.3)
    assert all(
        scorecard[f"{name}_r2"]["meets_goal"] == errors[name]["meets_r2_goal"]
        for name in LABEL_DEFAULTS
    )


def create_feed_fetches(spark, **feeds):
    """Create fetches of synthetic feeds (lists of item tag dicts), plus one malformed feed."""

    def build_item_xml(tags: dict) -> str:
        return (
            "<item>"
            + "".join(f"<{tag}>{tags[tag]}</{tag}>" for tag in tags)
            + "</item>"
        )

    items_xml = {
        url: "".join(map(build_item_xml, items)) for url, items in feeds.items()
    }
    bodies = {
        url: f"<rss><channel>{items}</channel></rss>"
        for url, items in items_xml.items()
    }
    rows = [
        {"fetch_id": n, "feed_url": url, "response_body": body}
        for n, (url, body) in enumerate((bodies | {"broken": "<rss>"}).items())
    ]
    defaults = {"http_status": 200, "fetched_at": at("2025-07-01 01:00")}
    return {"feed_fetches": create_raw_df(spark, "feed_fetches", rows, **defaults)}


def test_new_episode_history_uses_only_catalogue_episodes(spark, warehouse_dir):
    days = [date(2025, 4, 1), date(2025, 6, 29)]
    episodes = [{"episode_id": str(day), "published_date": day} for day in days]
    items = [
        {"pubDate": "Sun, 29 Jun 2025 20:00 EDT", "itunes:duration": "1:02:30"},
        {
            "pubDate": "29 jun 25 10:00:01 +0530",
            "itunes:duration": 90,
            "itunes:episode": "9" * 12,
        },
        {"pubDate": "31 Feb 2025 00:00:00 GMT", "itunes:duration": "an hour"},
    ]
    source = create_catalogue_tables(
        spark, episodes, [{"episode_id": str(day)} for day in days]
    )
    source |= create_feed_fetches(spark, f=items, unknown=items[:1])
    forecast_df = jobs.new_episode_forecast(spark, source, warehouse_dir)
    assert [row[3:7] for row in collect_sorted_tuples(forecast_df)] == [
        (at("2025-06-30 00:00"), 62.5, 1, 2),
        (at("2025-06-29 04:30:01"), 1.5, 10**12 - 1, 1),
        (at("2025-07-01 01:00"), 30, 3, 1),
        (at("2025-06-30 00:00"), 62.5, 1, 0),
    ]
    stored = Warehouse(spark, warehouse_dir).read("gold", "new_episode_forecast")
    assert stored.dropna().where("size(leading_features) = 10").count() == 4


def test_new_episode_forecast_matches_identical_catalogue_episode(
    spark, small, warehouse_dir
):
    episode = {"episode_id": "twin", "title": "The best 10?", "duration_seconds": 4000}
    episode |= {
        "published_date": date(2025, 6, 28),
        "release_time": at("2025-06-28 09:00"),
    }
    source = create_catalogue_tables(spark, [episode], [])
    source = {
        name: read_table(spark, small, name).unionByName(source[name])
        for name in source
    }
    expected = collect_by_key(
        jobs.episode_performance_forecast(spark, source, warehouse_dir), "episode_id"
    )

    tags = {
        "title": "The best 10?",
        "itunes:duration": 4000,
        "pubDate": "28 Jun 2025 09:00 GMT",
    }
    forecast_df = jobs.new_episode_forecast(
        spark, source | create_feed_fetches(spark, f=[tags]), warehouse_dir
    )
    prediction_cols = forecast_df.columns[7:]
    assert collect_sorted_tuples(forecast_df, *prediction_cols) == [
        pytest.approx(tuple(map(expected["twin"].get, prediction_cols)))
    ]
    assert (
        ModelRegistry(Warehouse(spark, warehouse_dir), MODEL_NAME).latest().version == 1
    )


def test_text_features_handle_unicode_and_null_text(spark):
    title = "Best\N{NO-BREAK SPACE}badge ٣? GREAT best"
    episodes = [
        {"episode_id": "a", "title": title, "description": "🎧..."},
        {"episode_id": "b"},
    ]
    assert collect_sorted_tuples(
        jobs.episode_text_features(spark, create_catalogue_tables(spark, episodes, []))
    ) == [
        ("a", 24, 5, 4, 1, 4, 1, 1, 2 / 3, 0.5),
        ("b", 0, 0, 0, 0, 1, 0, 0, 0.5, 0.5),
    ]
