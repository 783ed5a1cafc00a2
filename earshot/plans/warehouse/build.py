"""Build the warehouse: publish every model, run data quality checks and record the run."""

import logging
from collections.abc import Callable
from datetime import date
from functools import partial
from operator import call
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.defaults import RUN_DATE, START_DATE
from earshot.functions.utc import timestamp_literal
from earshot.plans.quality.checks import (
    MODEL_CHECKS,
    SOURCE_CHECKS,
    CheckSuite,
    run_checks,
)
from earshot.plans.runs import (
    SKIPPED,
    SUCCESS,
    StepResult,
    record_run,
    run_step,
    with_load_time,
)
from earshot.plans.warehouse.dimensions import (
    DIM_EPISODES,
    DIM_PODCAST,
    build_episode_dimension,
    build_podcast_dimension,
)
from earshot.plans.warehouse.facts import FACT, load_all_events, load_new_events
from earshot.plans.warehouse.performance import PERFORMANCE, podcast_performance
from earshot.plans.warehouse.staging import (
    staged_episodes,
    stage_events,
    staged_podcasts,
)
from earshot.session import run_concurrently, create_local_dataframe
from earshot.sources.raw import Source, read_table, require_tables
from earshot.sources.tables import TableSpec
from earshot.sources.warehouse import PRODUCTION, Warehouse

logger = logging.getLogger(__name__)

BRONZE_TABLES = ("rss_feeds", "rss_episodes", "listening_events")
LINEAGE = TableSpec("artifacts", "model_lineage")

SUMMARY_SCHEMA = """
    model_name string, layer string, materialization string, parents array<string>,
    row_count bigint, status string
"""


class Model(NamedTuple):
    """A node in the build DAG.

    ``publish`` takes one DataFrame per entry in ``parents`` and returns the published model.
    """

    name: str
    layer: str
    materialization: str
    parents: tuple[str, ...]
    publish: Callable[..., DataFrame]


def _define_models(
    warehouse: Warehouse, start_date: date, run_date: date, rebuild: bool
) -> list[Model]:
    """Return the models in dependency order."""

    def define_view(name: str, parent: str, build: Callable[..., DataFrame]) -> Model:
        def publish(df: DataFrame) -> DataFrame:
            return warehouse.publish_view("silver", name, build(df, start_date))

        return Model(name, "silver", "view", (parent,), publish)

    def define_table(
        spec: TableSpec, parents: tuple[str, ...], build: Callable[..., DataFrame]
    ) -> Model:
        def publish(*inputs: DataFrame) -> DataFrame:
            return warehouse.publish(spec, with_load_time(build(*inputs), run_date))

        return Model(spec.name, spec.layer, "table", parents, publish)

    def load_fact(events: DataFrame, episodes: DataFrame) -> DataFrame:
        load = load_all_events if rebuild else load_new_events
        load(warehouse.table(FACT), events, episodes, run_date)
        return warehouse.register(FACT)

    fact_parents = ("stage_listening_events", "dim_episodes")
    return [
        define_view(
            "stage_podcasts", "rss_feeds", partial(staged_podcasts, as_of=run_date)
        ),
        define_view("stage_episodes", "rss_episodes", staged_episodes),
        define_view("stage_listening_events", "listening_events", stage_events),
        define_table(
            DIM_PODCAST,
            ("stage_podcasts",),
            partial(build_podcast_dimension, run_date=run_date),
        ),
        define_table(
            DIM_EPISODES, ("stage_episodes", "dim_podcast"), build_episode_dimension
        ),
        Model(FACT.name, FACT.layer, "incremental", fact_parents, load_fact),
        define_table(
            PERFORMANCE, ("dim_podcast", "dim_episodes", FACT.name), podcast_performance
        ),
    ]


def _build_model(model: Model, published: dict[str, DataFrame]) -> StepResult:
    """Publish a model and add it to ``published``, or skip it if any parent is missing."""
    if not all(parent in published for parent in model.parents):
        logger.warning("skipping %s: a parent was not built", model.name)
        return StepResult(model.name, SKIPPED)

    def publish() -> DataFrame:
        published[model.name] = model.publish(
            *(published[parent] for parent in model.parents)
        )
        return published[model.name]

    result = run_step(model.name, publish)
    if result.status != SUCCESS:
        published.pop(model.name, None)
    return result


def _build_lineage(summary: DataFrame, run_date: date) -> DataFrame:
    edges = summary.select(F.explode("parents").alias("parent_model"), "model_name")
    is_source = F.col("parent_model").isin(*BRONZE_TABLES)
    return edges.select(
        "parent_model",
        F.col("model_name").alias("child_model"),
        F.when(is_source, "source").otherwise("model").alias("dependency_type"),
        timestamp_literal(run_date).alias("created_at"),
    )


def build_warehouse(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str | None = None,
    *,
    target: str = PRODUCTION,
    start_date: date = START_DATE,
    run_date: date = RUN_DATE,
    rebuild: bool = False,
) -> DataFrame:
    """Build the silver and gold models from bronze, run data quality checks and record the run.

    Returns one row per model. A failed model is reported and its downstream models are skipped;
    failed checks do not block the build. Check results, failing rows, run results and lineage are
    written to the ``artifacts`` layer. An interrupted build is safe to rerun. The fact table is
    loaded incrementally unless ``rebuild`` is set.
    """
    require_tables(spark, source, BRONZE_TABLES)
    warehouse = Warehouse(spark, warehouse_dir, target)
    models = _define_models(warehouse, start_date, run_date, rebuild)
    bronze = {name: read_table(spark, source, name) for name in BRONZE_TABLES}

    def run_suite(suite: CheckSuite, tables: dict[str, DataFrame]) -> StepResult:
        return run_step(suite.name, partial(run_checks, warehouse, suite, tables))

    def build_and_check() -> list[StepResult]:
        published = dict(bronze)
        return [
            *(_build_model(model, published) for model in models),
            run_suite(MODEL_CHECKS, published),
        ]

    (*results, model_check_result), source_check_result = run_concurrently(
        spark, call, [build_and_check, partial(run_suite, SOURCE_CHECKS, bronze)]
    )
    record_run(
        warehouse,
        "build_warehouse",
        [*results, source_check_result, model_check_result],
    )

    rows = [
        (name, layer, materialization, sorted(parents), result.row_count, result.status)
        for (name, layer, materialization, parents, _), result in zip(
            models, results, strict=True
        )
    ]
    summary = create_local_dataframe(spark, rows, SUMMARY_SCHEMA)
    warehouse.table(LINEAGE).replace(_build_lineage(summary, run_date).coalesce(1))
    return summary
