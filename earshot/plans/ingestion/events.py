"""Ingestion of listening events into daily partitions."""

from datetime import UTC, datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.utc import timestamp_literal
from earshot.plans.ingestion.bronze import EVENTS, append_delivery, with_event_date
from earshot.sources.raw import Source, read_table, require_columns
from earshot.sources.tables import LoadId
from earshot.sources.warehouse import Warehouse

LoadMode = Literal["append", "replace"]

REQUIRED_COLUMNS = (
    "event_id",
    "user_id",
    "episode_id",
    "tenant_id",
    "event_type",
    "event_timestamp",
    "ingestion_timestamp",
)

INITIAL_LOAD_END = datetime(2025, 6, 1, tzinfo=UTC)


def read_event_delivery(spark: SparkSession, source: Source) -> DataFrame:
    require_columns(spark, source, "listening_events", REQUIRED_COLUMNS)
    return read_table(spark, source, "listening_events")


def load_events(
    warehouse: Warehouse,
    events: DataFrame,
    mode: LoadMode = "append",
    load_id: str | None = None,
) -> None:
    """Write events unchanged to their event date partition, including late-arriving events.

    Loads are atomic, and re-appending a delivery adds only new rows.
    """
    table = warehouse.table(EVENTS)
    dated_events = with_event_date(events)
    if mode == "replace":
        table.replace(dated_events, LoadId(load_id) if load_id else None)
    elif mode == "append":
        append_delivery(table, dated_events, load_id)
    else:
        raise ValueError(f"mode must be 'append' or 'replace', not {mode!r}")


def load_event_delivery(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str,
    *,
    mode: LoadMode = "append",
    load_id: str | None = None,
) -> DataFrame:
    """Load one delivery of events into bronze and return the table's row count per event date."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_events(warehouse, read_event_delivery(spark, source), mode, load_id)
    events_by_date = warehouse.table(EVENTS).read().groupBy("event_date")
    return events_by_date.agg(F.count("*").alias("row_count"))


def ingest_listening_events(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str | None = None,
    *,
    initial_load_end: datetime = INITIAL_LOAD_END,
) -> DataFrame:
    """Reload the bronze events table and return daily reconciliation metrics.

    Events ingested before ``initial_load_end`` replace the table; the others are then appended.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    events = read_event_delivery(spark, source)
    is_appended = F.col("ingestion_timestamp") >= timestamp_literal(initial_load_end)
    load_events(warehouse, events.filter(~is_appended), "replace")
    load_events(
        warehouse, events.filter(is_appended), "append", f"from {initial_load_end}"
    )
    return (
        warehouse.table(EVENTS)
        .read()
        .groupBy("event_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("event_id").alias("distinct_events"),
            F.count_if(is_appended).alias("appended_rows"),
            F.min("event_timestamp").alias("first_event"),
            F.max("event_timestamp").alias("last_event"),
        )
    )
