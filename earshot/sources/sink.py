"""Streaming appends to a table through Spark's exactly-once Parquet sink.

    <table>/stream/<day column>=<day>/batch=<time>/part-*.parquet

Files cannot be removed from the sink's metadata log. When a date partition is compacted, recomputed
or expired, the table records its last released (superseded) batch and reads only later batches.
"""

import json
from dataclasses import dataclass, field
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from earshot.functions.numeric import fill_null
from earshot.sources.days import Days, parse_partition_date, is_in_days
from earshot.sources.files import glob_names, path_exists

BATCH_COLUMN = "batch"


def sink_writer(df: DataFrame, path: str, partition_col: str) -> DataStreamWriter:
    # The timestamp is constant within a micro-batch, even when it is replayed after a restart.
    batch_df = df.withColumn(BATCH_COLUMN, F.unix_millis(F.current_timestamp()))
    return (
        batch_df.writeStream.format("parquet")
        .partitionBy(partition_col, BATCH_COLUMN)
        .option("path", path)
    )


def has_sink(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_spark_metadata")


def has_batches(spark: SparkSession, path: str) -> bool:
    return bool(glob_names(spark, f"{path}/_spark_metadata/[0-9]*"))


@dataclass(frozen=True)
class SinkSnapshot:
    """A point-in-time listing of the sink's committed, unreleased files, by date partition."""

    rows: DataFrame | None = None
    files: dict[date | None, list[str]] = field(default_factory=dict)

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_col: str,
        released_batches: dict[str, int],
    ) -> Self:
        df = spark.read.schema(
            StructType(list(schema)).add(BATCH_COLUMN, "long")
        ).parquet(path)
        files = {}
        for file in df.inputFiles():
            partition_date = parse_partition_date(file.split("/")[-3])
            if _parse_batch_id(file) > released_batches.get(str(partition_date), 0):
                files.setdefault(partition_date, []).append(file)
        released_by_day = F.from_json(
            F.lit(json.dumps(released_batches)), "map<string, long>"
        )
        last_released = fill_null(
            released_by_day[fill_null(F.col(partition_col).cast("string"), str(None))],
            0,
        )
        return cls(
            df.filter(F.col(BATCH_COLUMN) > last_released).select(*schema.names), files
        )

    def on(self, partition_col: str, days: Days) -> Self:
        files = {day: paths for day, paths in self.files.items() if day in days}
        return (
            SinkSnapshot(
                self.rows.filter(is_in_days(F.col(partition_col), files)), files
            )
            if files
            else SinkSnapshot()
        )

    def last_batches(self) -> dict[str, int]:
        return {
            str(day): max(map(_parse_batch_id, paths))
            for day, paths in self.files.items()
        }

    def overlaps(self, released_batches: dict[str, int]) -> bool:
        first_batches = (
            (day, min(map(_parse_batch_id, paths))) for day, paths in self.files.items()
        )
        return any(
            batch_id <= released_batches.get(str(day), 0)
            for day, batch_id in first_batches
        )


def _parse_batch_id(file: str) -> int:
    return int(file.split("/")[-2].partition("=")[2])
