"""Streaming alerts on the request and audit logs.

Log entries may be duplicated, late or affected by clock skew, so these jobs use no watermark.
Instead, the required columns are stored in daily partitions for the silver layer's retention period,
and each micro-batch is evaluated together with the stored entries around its time range. Keyed
state would also cause skew by sending an entire attack or window to a single task.
"""

from collections.abc import Callable
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.numeric import fill_null
from earshot.functions.utc import utc_date
from earshot.operators.joins import lookup
from earshot.operators.ranking import first_per_key
from earshot.operators.reshape import union_by_name
from earshot.plans.operations.security import (
    ATTEMPT_WINDOW,
    blocked_addresses,
    failed_attempts,
)
from earshot.plans.operations.service import SERVER_ERROR
from earshot.session import persisted
from earshot.sources.days import is_in_days
from earshot.sources.raw import Source, stream_table
from earshot.sources.tables import Table, TableSpec
from earshot.sources.warehouse import Warehouse
from earshot.streaming.events import WINDOW, WINDOW_LENGTH, with_window_bounds
from earshot.streaming.outputs import build_foreach_batch_output, run_outputs

BLOCK_LIST = TableSpec("gold", "blocked_addresses")
FAILED_ATTEMPTS = TableSpec("silver", "failed_attempts", "day")

ALERT_TRIGGER_INTERVAL = "1 minute"

MAX_ERROR_RATE = 0.05
MAX_P95_SECONDS = 1.0


def _append_if_not_empty(table: Table, rows: DataFrame) -> None:
    """Append ``rows``, if any. Most batches raise no alerts and should not write empty files."""
    with persisted(rows):
        if rows.count():
            table.append(rows.hint("rebalance"))


def _read_log_near_batch(
    log_table: Table, batch: DataFrame, timestamp_col: str, margin: timedelta
) -> DataFrame:
    """Read log rows within ``margin`` of any batch row. A few other rows may be included."""
    lower_bound = F.col(timestamp_col) - margin
    upper_bound = F.col(timestamp_col) + margin
    days = F.array_union(
        F.collect_set(utc_date(lower_bound)), F.collect_set(utc_date(upper_bound))
    )
    days, *bounds_micros = batch.agg(
        days, F.unix_micros(F.min(lower_bound)), F.unix_micros(F.max(upper_bound))
    ).first()
    start, end = (F.timestamp_micros(F.lit(micros or 0)) for micros in bounds_micros)
    return log_table.read().filter(
        is_in_days(F.col("day"), days) & F.col(timestamp_col).between(start, end)
    )


def stream_failed_auth_blocks(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str | None = None,
    *,
    checkpoint_dir: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Permanently block each IP address, once, on its fifth failed sign-in within an hour.

    Only attempts from unblocked addresses are stored, so at most four per address per hour.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    attempts = failed_attempts(stream_table(spark, source, "audit_events"))
    attempts = attempts.withColumn("day", utc_date("event_timestamp"))
    log_table = warehouse.table(FAILED_ATTEMPTS).ensure(attempts.schema)
    block_list = warehouse.table(BLOCK_LIST).ensure(
        blocked_addresses(log_table.read()).schema
    )

    def exclude_blocked(rows: DataFrame) -> DataFrame:
        return lookup(
            rows, block_list.read().select("ip_address"), ["ip_address"], "left_anti"
        )

    def write_batch(batch: DataFrame) -> None:
        # A replayed batch may store an attempt twice, but it is still counted once.
        with persisted(batch):
            stored_attempts = _read_log_near_batch(
                log_table, batch, "event_timestamp", ATTEMPT_WINDOW
            )
            _append_if_not_empty(
                block_list,
                blocked_addresses(exclude_blocked(batch.unionByName(stored_attempts))),
            )
            log_table.append(exclude_blocked(batch))

    output = build_foreach_batch_output(
        BLOCK_LIST.name,
        attempts,
        write_batch,
        ALERT_TRIGGER_INTERVAL,
        [log_table, block_list],
    )
    run_outputs(warehouse, [output], checkpoint_dir, live)
    return block_list.read()


class _WindowMonitor(NamedTuple):
    """An alert rule: ``measure`` aggregates ``column`` per window; ``judge`` adds ``is_alert``."""

    name: str
    column: str
    measure: Column
    judge: Callable[[DataFrame], DataFrame]

    def windows_of(self, batch: DataFrame, stored_requests: DataFrame) -> DataFrame:
        """Recompute metrics over deduplicated requests for every window the batch affects."""
        return (
            union_by_name([batch.withColumn("is_new", F.lit(True)), stored_requests])
            .groupBy("request_id", "requested_at", self.column)
            .agg(F.max("is_new").alias("is_new"))
            .groupBy(F.window("requested_at", WINDOW))
            .agg(
                F.count("*").alias("request_count"),
                self.measure,
                F.max("is_new").alias("is_new"),
            )
            .filter("is_new")
            .drop("is_new")
            .transform(with_window_bounds)
        )

    def run(
        self,
        warehouse: Warehouse,
        source: Source,
        checkpoint_dir: str | None,
        live: bool,
    ) -> DataFrame:
        """Maintain ``<name>_windows`` and record each alerting window once in ``<name>_alerts``.

        A new version of a window is appended whenever it receives requests, and the version with
        the highest request count is used. Alerts do not wait for late data, but a live job skips
        the window still in progress, where one early failure would look like an outage.
        """
        requests = (
            stream_table(warehouse.spark, source, "api_requests")
            .filter(F.col(self.column).isNotNull())
            .select("request_id", "requested_at", self.column)
            .withColumn("day", utc_date("requested_at"))
        )
        log_table = warehouse.table(TableSpec("silver", f"{self.name}_requests", "day"))
        windows_table = warehouse.table(TableSpec("streaming", f"{self.name}_windows"))
        log_snapshot = log_table.ensure(requests.schema).read()
        windows_table.ensure(self.windows_of(log_snapshot, log_snapshot).schema)

        def evaluate_windows() -> DataFrame:
            versions = windows_table.read()
            most_complete_first = list(map(F.desc, versions.columns[2:]))
            return self.judge(
                first_per_key(versions, ["window_start"], most_complete_first)
            )

        alerts_table = warehouse.table(TableSpec("gold", f"{self.name}_alerts")).ensure(
            evaluate_windows().schema
        )

        def write_batch(batch: DataFrame) -> None:
            with persisted(batch):
                stored_requests = _read_log_near_batch(
                    log_table, batch, "requested_at", WINDOW_LENGTH
                )
                windows_table.append(
                    self.windows_of(batch, stored_requests).hint("rebalance")
                )
                log_table.append(batch)
            alerts = evaluate_windows().filter("is_alert")
            if live:
                alerts = alerts.filter(F.col("window_end") <= F.current_timestamp())
            _append_if_not_empty(
                alerts_table,
                alerts.join(alerts_table.read(), "window_start", "left_anti"),
            )

        output = build_foreach_batch_output(
            self.name,
            requests,
            write_batch,
            ALERT_TRIGGER_INTERVAL,
            [log_table, windows_table, alerts_table],
        )
        run_outputs(warehouse, [output], checkpoint_dir, live)
        return evaluate_windows()


def _flag_error_rate_alerts(windows: DataFrame) -> DataFrame:
    error_rate = F.col("error_count") / F.col("request_count")
    return windows.withColumns(
        {"error_rate": error_rate, "is_alert": error_rate > MAX_ERROR_RATE}
    )


def _flag_latency_alerts(windows: DataFrame) -> DataFrame:
    is_slow = F.col("p95_latency") > MAX_P95_SECONDS
    previous_windows = windows.select(
        F.col("window_end").alias("window_start"), is_slow.alias("was_slow")
    )
    return windows.join(previous_windows, "window_start", "left").select(
        *windows.columns, (is_slow & fill_null("was_slow", False)).alias("is_alert")
    )


def stream_error_rate_alerts(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str | None = None,
    *,
    checkpoint_dir: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Raise an alert for each five-minute window in which over 5% of requests fail."""
    error_count = F.count_if(F.col("response_code") >= SERVER_ERROR).alias(
        "error_count"
    )
    monitor = _WindowMonitor(
        "error_rate", "response_code", error_count, _flag_error_rate_alerts
    )
    return monitor.run(Warehouse(spark, warehouse_dir), source, checkpoint_dir, live)


def stream_latency_alerts(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str | None = None,
    *,
    checkpoint_dir: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Raise an alert when p95 latency exceeds one second in two consecutive windows."""
    p95_latency = F.percentile_approx("latency_seconds", 0.95).alias("p95_latency")
    monitor = _WindowMonitor(
        "latency", "latency_seconds", p95_latency, _flag_latency_alerts
    )
    return monitor.run(Warehouse(spark, warehouse_dir), source, checkpoint_dir, live)
