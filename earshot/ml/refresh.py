"""Scheduled model refresh: retrain stale models, run batch scoring and publish the results."""

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from earshot.defaults import AS_OF
from earshot.functions.utc import as_utc
from earshot.ml import (
    appeal,
    clustering,
    collaborative,
    forecast,
    recommendations,
    segments,
)
from earshot.ml.registry import ModelRegistry
from earshot.plans.runs import record_run, run_step
from earshot.session import run_concurrently, create_local_dataframe
from earshot.sources.raw import Source, require_tables
from earshot.sources.tables import TableSpec
from earshot.sources.warehouse import Warehouse

INPUTS = ("listening_events", "rss_feeds", "rss_episodes", "episode_performance")

EPISODE_FORECASTS = TableSpec("gold", "episode_forecasts")
PODCAST_APPEAL = TableSpec("gold", "podcast_appeal")

SUMMARY_SCHEMA = """
    table_name string, model_name string, model_version int, row_count bigint, status string
"""


class ScoringOutput(NamedTuple):
    """A gold table, the model that populates it, and the function that publishes it."""

    table: TableSpec
    model: str
    publish: Callable[[], DataFrame]


def _build_scoring_outputs(
    warehouse: Warehouse, source: Source, as_of: datetime, retrain: bool
) -> list[ScoringOutput]:
    def run_job(job: Callable[..., DataFrame], **options: object) -> DataFrame:
        return job(warehouse.spark, source, warehouse.root, retrain=retrain, **options)

    def publish_forecasts() -> DataFrame:
        forecasts = run_job(
            forecast.episode_performance_forecast, run_date=as_utc(as_of).date()
        )
        return warehouse.publish(EPISODE_FORECASTS, forecasts)

    def publish_appeal_scores() -> DataFrame:
        return warehouse.publish(PODCAST_APPEAL, run_job(appeal.podcast_appeal_model))

    def publish_profiles() -> DataFrame:
        return run_job(segments.user_profiles, as_of=as_of)

    def publish_recommendations() -> DataFrame:
        return run_job(recommendations.served_recommendations)

    return [
        ScoringOutput(EPISODE_FORECASTS, forecast.MODEL_NAME, publish_forecasts),
        ScoringOutput(PODCAST_APPEAL, appeal.MODEL_NAME, publish_appeal_scores),
        ScoringOutput(segments.USER_PROFILES, clustering.MODEL_NAME, publish_profiles),
        ScoringOutput(
            recommendations.SERVED_RECOMMENDATIONS_TABLE,
            collaborative.MODEL_NAME,
            publish_recommendations,
        ),
    ]


def refresh_models(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
    retrain: bool = False,
) -> DataFrame:
    """Publish fresh forecasts, appeal scores, listener profiles and recommendations.

    A model is trained first if it is missing or stale, or if ``retrain`` is set. Returns one
    summary row per table with its model version. A failed step leaves its table unchanged, is
    recorded in ``artifacts/run_results`` and does not stop the other steps.
    """
    require_tables(spark, source, INPUTS)
    warehouse = Warehouse(spark, warehouse_dir)
    outputs = _build_scoring_outputs(warehouse, source, as_of, retrain)
    results = run_concurrently(
        spark, lambda output: run_step(output.table.name, output.publish), outputs
    )
    record_run(warehouse, "refresh_models", results)

    rows = []
    for output, result in zip(outputs, results, strict=True):
        latest_model = ModelRegistry(warehouse, output.model).latest()
        version = latest_model.version if latest_model else None
        rows.append(
            (result.name, output.model, version, result.row_count, result.status)
        )
    return create_local_dataframe(spark, rows, SUMMARY_SCHEMA)
