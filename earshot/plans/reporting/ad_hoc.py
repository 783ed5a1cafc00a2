"""Ad hoc SQL queries across all warehouse layers."""

from pyspark.sql import DataFrame, SparkSession

from earshot.functions.engagement import register_sql_functions
from earshot.plans.reporting.build import VIEWS
from earshot.plans.warehouse.staging import (
    staged_episodes,
    stage_events,
    staged_podcasts,
)
from earshot.sources.raw import Source, read_all_tables
from earshot.sources.schemas import RAW_SCHEMAS
from earshot.sources.warehouse import Warehouse

# Maps each staging view to its builder function and raw source table.
STAGING_VIEWS = {
    "stage_podcasts": (staged_podcasts, "rss_feeds"),
    "stage_episodes": (staged_episodes, "rss_episodes"),
    "stage_listening_events": (stage_events, "listening_events"),
}


def run_query(
    spark: SparkSession,
    source: Source,
    statement: str,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Run a SQL statement against the raw tables, silver views and warehouse tables.

    Raw tables are registered under their own names and everything else as ``<layer>_<name>``.
    The SQL functions ``engagement_score`` and ``live_engagement_score`` are also available.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    tables = read_all_tables(spark, source)
    for name in tables.keys() & RAW_SCHEMAS.keys():
        tables[name].createOrReplaceTempView(name)
    for name, (build_view, source_table) in STAGING_VIEWS.items():
        if source_table in tables:
            warehouse.publish_view("silver", name, build_view(tables[source_table]))
    for name, (source_table, columns) in VIEWS.items():
        if source_table in tables:
            warehouse.publish_view(
                "silver", name, tables[source_table].select(*columns)
            )
    warehouse.register_tables()
    register_sql_functions(spark)
    return spark.sql(statement)
