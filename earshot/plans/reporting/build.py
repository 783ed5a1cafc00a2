"""Publish all reporting marts in one run."""

from pyspark.sql import DataFrame, SparkSession

from earshot.plans.reporting import marts
from earshot.plans.runs import StepResult, record_run, run_step
from earshot.session import run_concurrently, create_local_dataframe
from earshot.sources.raw import Source, read_table
from earshot.sources.tables import TableSpec
from earshot.sources.warehouse import Warehouse

# Silver view name -> (bronze table, columns to select).
VIEWS = {
    "stg_rss_feeds": (
        "rss_feeds",
        (
            "feed_url",
            "title",
            "episode_count",
            "ingestion_timestamp",
            "source_type",
            "raw_content",
        ),
    ),
    "stg_listening_events": ("listening_events", marts.REPORTED_EVENT_COLUMNS),
    "stg_social_mentions": (
        "social_mentions",
        (
            "mention_id",
            "podcast_id",
            "platform",
            "mention_text",
            "sentiment_score",
            "mention_timestamp",
            "follower_count",
        ),
    ),
}

# Gold table spec -> (build function, input views).
TABLES = {
    marts.SOCIAL_PROFILE: (
        marts.build_social_profiles,
        ("stg_rss_feeds", "stg_social_mentions"),
    ),
    marts.EVENTS_WITH_CONTEXT: (marts.enrich_events, ("stg_listening_events",)),
    marts.USER_SUMMARY: (marts.build_user_summaries, ("stg_listening_events",)),
    marts.PLATFORM_PERFORMANCE: (
        marts.build_platform_summaries,
        ("stg_listening_events",),
    ),
    marts.NETWORK_SENTIMENT: (marts.build_network_sentiment, ("stg_social_mentions",)),
}


def publish_marts(warehouse: Warehouse, source: Source) -> list[StepResult]:
    """Publish the views, then the tables, and count their rows. Failures do not abort the run."""
    spark = warehouse.spark
    views: dict[str, DataFrame] = {}

    def run_view_step(name: str) -> StepResult:
        def publish() -> DataFrame:
            bronze_table, columns = VIEWS[name]
            df = read_table(spark, source, bronze_table).select(*columns)
            views[name] = warehouse.publish_view("silver", name, df)
            return views[name]

        return run_step(name, publish)

    def run_table_step(spec: TableSpec) -> StepResult:
        def publish() -> DataFrame:
            build, input_views = TABLES[spec]
            return warehouse.publish(
                spec, build(*(views[name] for name in input_views))
            )

        return run_step(spec.name, publish)

    return run_concurrently(spark, run_view_step, VIEWS) + run_concurrently(
        spark, run_table_step, TABLES
    )


def build_reporting_marts(
    spark: SparkSession, source: Source, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish three silver views and five gold reporting tables, and return their row counts.

    A failed model has a null count; its error is logged and saved to ``artifacts/run_results``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    results = publish_marts(warehouse, source)
    record_run(warehouse, "build_reporting_marts", results)
    rows = [
        (r.name, "silver" if r.name in VIEWS else "gold", r.row_count) for r in results
    ]
    return create_local_dataframe(
        spark, rows, "model_name string, layer string, row_count bigint"
    )
