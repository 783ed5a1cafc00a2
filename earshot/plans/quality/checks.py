"""Declarative data quality checks for the raw tables and warehouse models."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.numeric import fill_null
from earshot.operators.expectations import (
    Check,
    ForeignKey,
    Unique,
    accepted_values,
    any_failed,
    between,
    count_failures,
    not_null,
    primary_key,
    find_violations,
)
from earshot.operators.joins import lookup, with_size_stats
from earshot.operators.reshape import union_by_name
from earshot.plans.ingestion.bronze import with_ingestion_date
from earshot.plans.warehouse.dimensions import derive_podcasts, build_episode_dimension
from earshot.plans.warehouse.facts import FACT_COLUMNS, build_listening_fact
from earshot.plans.warehouse.performance import podcast_performance
from earshot.plans.warehouse.staging import staged_episodes, stage_events
from earshot.session import create_local_dataframe, materialize
from earshot.sources.raw import Source, read_table
from earshot.sources.schemas import EVENT_TYPES
from earshot.sources.tables import TableSpec
from earshot.sources.warehouse import Warehouse

QUARANTINE = TableSpec("artifacts", "quarantined_events", "ingestion_date")


class CheckSuite(NamedTuple):
    """Checks grouped by table. ``subject`` is the result column that holds the table name."""

    name: str
    subject: str
    checks: Mapping[str, Sequence[Check]]

    @property
    def results(self) -> TableSpec:
        return TableSpec("artifacts", f"{self.name}_results")

    @property
    def failures(self) -> TableSpec:
        return TableSpec("artifacts", f"{self.name}_failures")


KNOWN_EVENT_TYPE = accepted_values("event_type", EVENT_TYPES)
COMPLETION_IN_RANGE = between("completion_percentage", 0, 100)
PLAUSIBLE_DURATION = between("duration_seconds", 1, 36000)

SOURCE_CHECKS = CheckSuite(
    "source_checks",
    "table_name",
    {
        "rss_feeds": [
            *primary_key("feed_url"),
            not_null("published_date"),
            not_null("ingestion_timestamp"),
        ],
        "rss_episodes": [
            *primary_key("episode_id"),
            not_null("feed_url"),
            not_null("published_date"),
            not_null("ingestion_timestamp"),
            PLAUSIBLE_DURATION,
        ],
        "listening_events": [
            *primary_key("event_id"),
            not_null("user_id"),
            not_null("episode_id"),
            not_null("ingestion_timestamp"),
            KNOWN_EVENT_TYPE,
            COMPLETION_IN_RANGE,
        ],
    },
)

MODEL_CHECKS = CheckSuite(
    "model_checks",
    "model_name",
    {
        "stage_episodes": [
            *primary_key("episode_key"),
            *primary_key("episode_id"),
            not_null("podcast_id"),
            PLAUSIBLE_DURATION,
        ],
        "stage_listening_events": [
            *primary_key("event_id"),
            not_null("episode_id"),
            KNOWN_EVENT_TYPE,
            between("completion_fraction", 0, 1),
        ],
        "dim_episodes": [
            *primary_key("episode_key"),
            *primary_key("episode_id"),
            not_null("podcast_id"),
            ForeignKey("podcast_id", "dim_podcast"),
            accepted_values("duration_bucket", ("short", "medium", "long")),
        ],
        "fct_listening_events": [
            *primary_key("event_id"),
            ForeignKey("episode_key", "dim_episodes"),
            ForeignKey("podcast_id", "dim_podcast"),
            KNOWN_EVENT_TYPE,
            between("engagement_score", 0, 100),
        ],
        "podcast_performance_metrics": [
            *primary_key("podcast_id"),
            ForeignKey("podcast_id", "dim_podcast"),
            between("avg_engagement_score", 0, 100),
            between("avg_completion_rate", 0, 1),
        ],
    },
)


def run_checks(
    warehouse: Warehouse, suite: CheckSuite, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a check suite, publish its failing rows and results, and return the results.

    Checks that depend on a table missing from ``tables`` are skipped.
    """
    runnable_checks = {
        name: [c for c in checks if not isinstance(c, ForeignKey) or c.parent in tables]
        for name, checks in suite.checks.items()
        if name in tables
    }
    violations = union_by_name(
        find_violations(tables, name, checks).select(
            F.lit(name).alias(suite.subject), "*"
        )
        for name, checks in runnable_checks.items()
    )
    failing_rows = warehouse.publish(suite.failures, violations)

    declared_checks = create_local_dataframe(
        warehouse.spark,
        [
            (name, check.column, check.name)
            for name in runnable_checks
            for check in runnable_checks[name]
        ],
        f"{suite.subject} string, column_name string, check_name string",
    )
    failure_counts = failing_rows.groupBy(*declared_checks.columns).count()
    results = declared_checks.join(failure_counts, declared_checks.columns, "left")
    results = results.select(
        *declared_checks.columns, fill_null("count", 0).alias("failures")
    )
    return warehouse.publish(suite.results, _with_status(results))


def _with_status(failure_counts: DataFrame) -> DataFrame:
    return failure_counts.withColumn(
        "status", F.when(F.col("failures") == 0, "pass").otherwise("fail")
    )


def source_quality_checks(
    spark: SparkSession, source: Source, warehouse_dir: str | None = None
) -> DataFrame:
    """Count data quality check failures in the raw feed, episode and event tables.

    A warehouse build runs the same checks and also stores the failing rows.
    """
    tables = {name: read_table(spark, source, name) for name in SOURCE_CHECKS.checks}
    failure_counts = union_by_name(
        count_failures(tables, name, checks).select(
            F.lit(name).alias(SOURCE_CHECKS.subject), "*"
        )
        for name, checks in SOURCE_CHECKS.checks.items()
    )
    results = _with_status(failure_counts).coalesce(1)
    return Warehouse(spark, warehouse_dir).publish(SOURCE_CHECKS.results, results)


def model_quality_checks(
    spark: SparkSession, source: Source, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate the silver and gold models built from the raw tables, including foreign keys.

    The models are built in scratch space, so a delivery can be validated before it is published.
    """
    episodes = staged_episodes(read_table(spark, source, "rss_episodes"))
    events = stage_events(read_table(spark, source, "listening_events"))
    dim_podcast = materialize(derive_podcasts(spark, source), "podcasts")
    dim_episodes = materialize(
        build_episode_dimension(episodes, dim_podcast), "episodes"
    )
    fact = materialize(
        build_listening_fact(events, dim_episodes).select(*FACT_COLUMNS), "fact"
    )
    models = {
        "stage_episodes": episodes,
        "stage_listening_events": events,
        "dim_podcast": dim_podcast,
        "dim_episodes": dim_episodes,
        "fct_listening_events": fact,
        "podcast_performance_metrics": podcast_performance(
            dim_podcast, dim_episodes, fact
        ),
    }
    return run_checks(Warehouse(spark, warehouse_dir), MODEL_CHECKS, models)


def quarantine_failed_events(
    spark: SparkSession, source: Source, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid raw events with all their columns and the names of the failed checks."""
    events = read_table(spark, source, "listening_events")
    unique_check = Unique("event_id")
    row_checks = (KNOWN_EVENT_TYPE, COMPLETION_IN_RANGE)
    duplicate_ids = with_size_stats(unique_check.repeated(events))
    is_duplicate = F.col("occurrences").isNotNull()
    check_names = [F.when(check.failed(), check.name) for check in row_checks]
    failed_checks = F.array_sort(
        F.array_compact(F.array(*check_names, F.when(is_duplicate, unique_check.name)))
    )
    invalid_events = (
        lookup(events, duplicate_ids, ["event_id"])
        .filter(any_failed(row_checks) | is_duplicate)
        .select(*events.columns, failed_checks.alias("failed_checks"))
    )
    return (
        Warehouse(spark, warehouse_dir)
        .publish(QUARANTINE, with_ingestion_date(invalid_events))
        .select(
            "event_id",
            "user_id",
            "episode_id",
            "event_type",
            "completion_percentage",
            "ingestion_timestamp",
            "failed_checks",
        )
    )
