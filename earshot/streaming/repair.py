"""Batch jobs over stored messages that audit late events and backfill the streaming metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earshot.functions.utc import seconds_between
from earshot.operators.joins import lookup, with_size_stats
from earshot.session import materialize
from earshot.sources.raw import Source, read_table
from earshot.sources.warehouse import Warehouse
from earshot.streaming.events import (
    ALLOWED_LATENESS,
    WINDOW,
    get_valid_events,
    window_metrics,
)
from earshot.streaming.listening import WINDOW_METRICS, with_window_date


def window_metrics_backfill(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str | None = None,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Recompute exact five-minute metrics, including late events, and overwrite the affected days.

    Days without stored messages are left unchanged. If a streaming job writes to the same table,
    pause it and only backfill days whose windows it has already closed.
    """
    events = get_valid_events(read_table(spark, source, "event_messages"))
    if first_day is not None:
        events = events.filter(F.col("event_date") >= first_day)
    if last_day is not None:
        events = events.filter(F.col("event_date") <= last_day)
    table = Warehouse(spark, warehouse_dir).table(WINDOW_METRICS)
    table.overwrite_days(with_window_date(window_metrics(events)))
    return table.read().drop("window_date")


def late_event_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return the events the streaming job drops because the watermark has passed their window.

    The streaming job is simulated as one micro-batch (``delivery``) per minute of arrival time.
    """
    events = materialize(
        get_valid_events(read_table(spark, source, "event_messages")).select(
            "message_partition",
            "message_offset",
            "event_id",
            "event_timestamp",
            F.window("event_timestamp", WINDOW).end.alias("window_end"),
            seconds_between("event_timestamp", "broker_timestamp").alias(
                "delay_seconds"
            ),
            F.floor(F.unix_seconds("broker_timestamp") / 60).alias("delivery"),
        ),
        "arrivals",
    )
    # An unpartitioned window is safe here: it has one row per minute regardless of event volume.
    preceding_batches = Window.orderBy("delivery").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks = (
        events.groupBy("delivery")
        .agg(F.max("event_timestamp").alias("newest"))
        .select(
            "delivery",
            (F.max("newest").over(preceding_batches) - ALLOWED_LATENESS).alias(
                "watermark"
            ),
        )
    )
    return (
        lookup(events, with_size_stats(watermarks), ["delivery"], "inner")
        .filter(F.col("window_end") <= F.col("watermark"))
        .select(
            "message_partition",
            "message_offset",
            "event_id",
            "event_timestamp",
            "window_end",
            "watermark",
            "delay_seconds",
        )
    )
