"""The streaming job for listening events, plus a standalone job for each output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.utc import utc_date
from earshot.operators.reshape import union_by_name
from earshot.session import persisted
from earshot.sources.messages import read_message_stream
from earshot.sources.raw import Source
from earshot.sources.tables import LoadId, Table, TableSpec
from earshot.sources.warehouse import Warehouse
from earshot.streaming.events import enrich_events, get_valid_events, window_metrics
from earshot.streaming.outputs import (
    Output,
    build_append_output,
    build_foreach_batch_output,
    run_outputs,
)

LIVE_EVENTS = TableSpec("bronze", "live_events", "event_date")
UNIQUE_EVENTS = TableSpec("bronze", "unique_live_events", "event_date", ("event_id",))
LIVE_SCORES = TableSpec("silver", "live_engagement_scores", "arrival_date")
WINDOW_METRICS = TableSpec("silver", "window_metrics", "window_date", ("window_start",))

EVENTS_TRIGGER_INTERVAL = "30 seconds"
METRICS_TRIGGER_INTERVAL = "1 minute"

UNIQUE_EVENT_COLUMNS = (
    "event_id",
    "user_id",
    "episode_id",
    "session_id",
    "event_type",
    "event_timestamp",
    "completion_percentage",
    "platform",
)


def with_window_date(metrics: DataFrame) -> DataFrame:
    return metrics.withColumn("window_date", utc_date("window_start"))


def build_bronze_output(warehouse: Warehouse, messages: DataFrame) -> Output:
    return build_append_output(
        warehouse.table(LIVE_EVENTS), enrich_events(messages), EVENTS_TRIGGER_INTERVAL
    )


def _build_metrics_output(warehouse: Warehouse, messages: DataFrame) -> Output:
    metrics = with_window_date(window_metrics(get_valid_events(messages)))
    return build_append_output(
        warehouse.table(WINDOW_METRICS), metrics, METRICS_TRIGGER_INTERVAL
    )


def reconcile_daily_counts(warehouse: Warehouse) -> DataFrame:
    """Compare bronze row counts with the event counts of closed windows for each event date."""
    bronze_events = (
        warehouse.table(LIVE_EVENTS)
        .read()
        .select("event_date", "is_valid_event", F.lit(True).alias("is_message"))
    )
    window_counts = (
        warehouse.table(WINDOW_METRICS)
        .read()
        .select(F.col("window_date").alias("event_date"), "total_events")
    )
    return (
        union_by_name([bronze_events, window_counts])
        .groupBy("event_date")
        .agg(
            F.count("is_message").alias("bronze_rows"),
            F.count_if("is_valid_event").alias("valid_events"),
            F.count("total_events").alias("metric_rows"),
            F.coalesce(F.sum("total_events"), F.lit(0)).alias("metric_events"),
        )
    )


def run_listening_stream(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str | None = None,
    *,
    checkpoint_dir: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Populate the bronze table and the five-minute metrics from one message stream.

    If either output fails, the job raises its error. Returns the daily reconciliation.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    messages = read_message_stream(spark, source)
    outputs = [
        build_bronze_output(warehouse, messages),
        _build_metrics_output(warehouse, messages),
    ]
    run_outputs(warehouse, outputs, checkpoint_dir, live)
    return reconcile_daily_counts(warehouse)


def stream_events_to_bronze(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str | None = None,
    *,
    checkpoint_dir: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Parse, flag and append every message to bronze, including duplicate and invalid ones."""
    warehouse = Warehouse(spark, warehouse_dir)
    output = build_bronze_output(warehouse, read_message_stream(spark, source))
    run_outputs(warehouse, [output], checkpoint_dir, live)
    return warehouse.table(LIVE_EVENTS).read().drop("engagement_score")


def stream_engagement_scores(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str | None = None,
    *,
    checkpoint_dir: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Score each live event from its completion percentage, position, skips and rewinds."""
    warehouse = Warehouse(spark, warehouse_dir)
    scores = enrich_events(read_message_stream(spark, source)).select(
        "message_partition",
        "message_offset",
        "event_id",
        "engagement_score",
        utc_date("broker_timestamp").alias("arrival_date"),
    )
    table = warehouse.table(LIVE_SCORES)
    run_outputs(
        warehouse,
        [build_append_output(table, scores, EVENTS_TRIGGER_INTERVAL)],
        checkpoint_dir,
        live,
    )
    return table.read().drop("arrival_date")


def stream_window_metrics(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str | None = None,
    *,
    checkpoint_dir: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Append metrics per episode and platform once, when each five-minute window closes."""
    warehouse = Warehouse(spark, warehouse_dir)
    output = _build_metrics_output(warehouse, read_message_stream(spark, source))
    run_outputs(warehouse, [output], checkpoint_dir, live)
    return warehouse.table(WINDOW_METRICS).read().drop("window_date")


def _deduplicate_events(events: DataFrame) -> DataFrame:
    """Emit each event's earliest message in the batch it first arrives in, with its ``batch_time``.

    ``dropDuplicates`` would keep an arbitrary duplicate within a batch rather than the earliest.
    """
    arrival_order = F.struct("broker_timestamp", "message_partition", "message_offset")
    timestamped_events = events.withColumn("now", F.unix_millis(F.current_timestamp()))
    event_state = timestamped_events.groupBy("event_id").agg(
        F.min_by(F.struct(*events.columns), arrival_order).alias("first"),
        F.min("now").alias("batch_time"),
        F.max("now").alias("last_seen"),
    )
    return event_state.filter("batch_time = last_seen").select("first.*", "batch_time")


def _append_idempotently(table: Table, batch: DataFrame) -> None:
    """Append a batch using ``batch_time``, which is stable on replay, as the idempotency key."""
    with persisted(batch):
        if batch_time := batch.agg(F.max("batch_time")).first()[0]:
            table.append(batch.drop("batch_time"), LoadId(f"batch of {batch_time}"))


def stream_dedup_events(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str | None = None,
    *,
    checkpoint_dir: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Deduplicate producer retries, writing only the first copy of each valid event to bronze.

    Keyed state tracks every event ID, so each batch processes only its own messages. There is no
    watermark, so duplicates are detected regardless of arrival delay or event timestamp.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    events = get_valid_events(read_message_stream(spark, source))
    table = warehouse.table(UNIQUE_EVENTS).ensure(events.schema)
    new_events = _deduplicate_events(events)
    write_batch = partial(_append_idempotently, table)
    output = build_foreach_batch_output(
        table.spec.name,
        new_events,
        write_batch,
        EVENTS_TRIGGER_INTERVAL,
        [table],
        mode="update",
    )
    run_outputs(warehouse, [output], checkpoint_dir, live)
    return table.read().select(*UNIQUE_EVENT_COLUMNS)
