"""Compaction of a table's small files into files of a target size."""

import math
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.sources.tables import ROW_HASH, Table

TARGET_FILE_BYTES = 128 << 20


class FileStats(NamedTuple):
    count: int = 0
    size: int = 0


def get_file_stats_by_day(table: Table) -> dict[date | None, FileStats]:
    """Return the data file count and total bytes per day. Files are listed but not opened."""
    if not (paths := table.folders()):
        return {}
    files = table.spark.read.format("binaryFile").load(paths, recursiveFileLookup=True)
    partition_pattern = rf"/{table.spec.partition_by}=([^/]+)/(batch=\d+/)?[^/]+$"
    day = F.regexp_extract("path", partition_pattern, 1).try_cast("date")
    totals = files.groupBy(day).agg(F.count("*"), F.sum("length")).collect()
    return {day: FileStats(count, size) for day, count, size in totals}


def compact(
    table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> dict[date | None, FileStats]:
    """Compact partitions with too many files for their size; return all pre-compaction file stats.

    Each rewrite is verified and committed independently, so an interrupted run cannot lose or
    duplicate rows.
    """
    stats = get_file_stats_by_day(table)
    uncompacted_days = table.holdings().unmerged_days()
    target_counts = {
        day: math.ceil(day_stats.size / target_bytes)
        for day, day_stats in stats.items()
    }
    fragmented_days = {
        day
        for day in uncompacted_days & stats.keys()
        if stats[day].count > target_counts[day]
    }
    partition_col = table.spec.partition_by
    cluster_cols = table.spec.cluster_by

    def repartition_to_daily_files(df: DataFrame) -> DataFrame:
        return (
            df.repartition(len(single_file_days), partition_col)
            if partition_col
            else df.repartition(1)
        )

    def repartition_by_key_range(num_files: int, df: DataFrame) -> DataFrame:
        # Each file covers its own key range, and the row hash lets a hot key span several files.
        return df.repartitionByRange(num_files, *cluster_cols, ROW_HASH)

    if single_file_days := {day for day in fragmented_days if target_counts[day] == 1}:
        table.merge(table.holdings(single_file_days), repartition_to_daily_files)
    for day in fragmented_days - single_file_days:
        # Spark makes an extra pass to sample the range boundaries.
        table.merge(
            table.holdings({day}),
            partial(repartition_by_key_range, target_counts[day]),
            passes=2,
        )
    return stats
