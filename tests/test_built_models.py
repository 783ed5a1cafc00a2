"""Test that jobs return the same results from materialized warehouse models and raw tables."""

import pytest

from earshot import cli, jobs
from earshot.plans.warehouse.built import with_built_models
from earshot.sources.warehouse import Warehouse
from earshot.sql_twins import build_equivalent_sql
from tests.comparing import assert_matches_sql

ALL_SOURCE_TABLES = {"rss_feeds", "rss_episodes", "listening_events"}

# Raw tables that each job no longer needs once the models are materialized.
SKIPPED_TABLES = {
    "podcast_performance_metrics": ALL_SOURCE_TABLES,
    "engagement_dashboard": ALL_SOURCE_TABLES,
    "top_episodes_by_engagement": ALL_SOURCE_TABLES,
    "daily_tenant_podcast_report": ALL_SOURCE_TABLES,
    "podcast_term_weights": ALL_SOURCE_TABLES,
    "trending_episodes": {"rss_feeds", "rss_episodes"},
    "engagement_score_with_actions": {"rss_feeds", "rss_episodes"},
    "user_content_features": {"rss_feeds", "rss_episodes"},
    "dim_episodes": {"rss_feeds", "listening_events"},
}


@pytest.fixture(scope="module")
def warehouse(spark, rough):
    built_warehouse = Warehouse(spark)
    jobs.build_warehouse(spark, rough, built_warehouse.root)
    return built_warehouse


@pytest.mark.parametrize(
    "name", ["dim_podcast", "dim_episodes", "fct_listening_events"]
)
def test_model_is_rebuilt_from_inputs_instead_of_its_stored_table(
    spark, empty, warehouse, name
):
    assert getattr(jobs, name)(spark, with_built_models(empty, warehouse)).count() == 0


def test_raises_when_warehouse_has_no_models(spark, tiny):
    with pytest.raises(FileNotFoundError, match="no models"):
        with_built_models(tiny, Warehouse(spark))


def test_cli_reads_built_models(spark, rough, empty, warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "engagement_dashboard",
            empty,
            "--models-from",
            warehouse.root,
            "--output",
            output_path,
        ]
    )
    assert_matches_sql(
        spark.read.parquet(output_path),
        build_equivalent_sql("engagement_dashboard"),
        rough,
    )


def test_new_session_can_query_all_layers_in_sql(spark, rough, warehouse):
    query = """
        SELECT
            (SELECT count(*) FROM listening_events)
                - (SELECT count(*) FROM silver_stg_listening_events),
            (SELECT count(DISTINCT event_id) FROM silver_stage_listening_events)
                - (SELECT count(*) FROM gold_fct_listening_events),
            (SELECT count(*) FROM gold_fct_listening_events WHERE engagement_score IS DISTINCT FROM
                engagement_score(completion_percentage, episode_duration_seconds, platform_weight))
    """
    differences_df = jobs.run_query(spark.newSession(), rough, query, warehouse.root)
    assert tuple(differences_df.first()) == (0, 0, 0)
