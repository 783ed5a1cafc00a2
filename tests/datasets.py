"""Helpers for building dirty and empty copies of the raw tables, and small test DataFrames."""

from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from earshot.session import create_local_dataframe
from earshot.sources.raw import table_path
from earshot.sources.schemas import RAW_SCHEMAS

# Columns that the loaders always populate, or that distinguish versions of a record.
NON_NULL_COLUMNS = {
    "listening_events": {
        "event_id",
        "user_id",
        "episode_id",
        "tenant_id",
        "event_type",
        "event_timestamp",
        "ingestion_timestamp",
    },
    "event_messages": {
        "message_offset",
        "message_partition",
        "topic",
        "broker_timestamp",
    },
    "feed_fetches": {"fetch_id", "feed_url", "fetched_at"},
    "rss_feeds": {"feed_url", "ingestion_timestamp", "source_type"},
    "rss_episodes": {"episode_id", "ingestion_timestamp"},
    "episode_performance": {"episode_id"},
    "social_mentions": {"mention_id"},
    "api_requests": {"request_id", "requested_at"},
    "audit_events": {"audit_id", "event_timestamp", "event_type", "details"},
}
TABLES_ALLOWING_DUPLICATES = {
    "listening_events",
    "rss_feeds",
    "rss_episodes",
    "social_mentions",
    "api_requests",
    "audit_events",
    "inference_log",
}


def write_dirty_copy(source: str, target: Path) -> str:
    rng = np.random.default_rng(7)
    for name in RAW_SCHEMAS:
        table = pq.read_table(table_path(source, name))
        # Give duplicate rows the same null mask so that they remain duplicates.
        _, distinct_row_ids = np.unique(
            list(map(str, table.to_pylist())), return_inverse=True
        )
        for index, column in enumerate(table.column_names):
            if column not in NON_NULL_COLUMNS.get(name, table.column_names):
                null_mask = pa.array(rng.random(len(table))[distinct_row_ids] < 0.08)
                table = table.set_column(
                    index, column, pc.if_else(null_mask, None, table[column])
                )
        row_indices = np.arange(len(table))
        if name in TABLES_ALLOWING_DUPLICATES:
            row_indices = np.concatenate(
                [row_indices, rng.choice(row_indices, len(row_indices) // 10)]
            )
        pq.write_table(
            table.take(rng.permutation(row_indices)), table_path(target, name)
        )
    return str(target)


def write_empty_copy(source: str, target: Path) -> str:
    for name in RAW_SCHEMAS:
        table = pq.read_table(table_path(source, name))
        pq.write_table(
            table if name == "tenants" else table.slice(0, 0), table_path(target, name)
        )
    return str(target)


def with_read_counter(df, rows_read):
    """Wrap ``df`` so that every row read increments the ``rows_read`` accumulator."""

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def create_raw_df(spark, name: str, records: list[dict], **defaults):
    """Create a raw-table DataFrame from ``records``. Missing columns use ``defaults`` or null."""
    columns = StructType.fromDDL(RAW_SCHEMAS[name]).names
    merged = [defaults | record for record in records]
    assert all(set(record) <= set(columns) for record in merged)
    return create_local_dataframe(
        spark, [[r.get(c) for c in columns] for r in merged], RAW_SCHEMAS[name]
    )
