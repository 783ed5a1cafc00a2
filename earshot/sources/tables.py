"""Parquet tables with atomic commits.

Overwriting a Parquet folder deletes it first, and appending to one exposes partial loads.
Every batch write therefore goes to a new folder and then commits a small manifest listing the
table's folders. An interrupted job leaves the table unchanged, a job can read the table it is about
to replace, and files are never modified or deleted. Streams append through Spark's own file sink.

    <table>/data/write=<id>/[<day column>=<day>/]part-*.parquet
    <table>/versions/<number>.json
"""

import uuid
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructField, StructType

from earshot.functions.measures import checksum_aggregates, daily_checksums, row_hash
from earshot.sources.days import Days, parse_partition_date
from earshot.sources.files import (
    VersionLog,
    WriteConflictError,
    glob_names,
    move_folder,
)
from earshot.sources.layout import repartition_by_day
from earshot.sources.sink import SinkSnapshot, has_batches, has_sink, sink_writer

# Folder prefixes that distinguish regular loads from compaction output.
LOADED, MERGED = "write=w", "write=m"

# Temporary column used to checksum rows during compaction.
ROW_HASH = "_merged_row_hash"

# Maximum number of writer positions tracked per table; the most recent writers are retained.
REMEMBERED_WRITERS = 256


@dataclass(frozen=True)
class TableSpec:
    """A table's name and layout: its date partition column and the sort order within files."""

    layer: str
    name: str
    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    compression: str | None = None


class LoadId(NamedTuple):
    """Idempotency key for a write: the writer's name and its position."""

    writer: str
    position: int = 0


@dataclass(frozen=True)
class RowLocations:
    """Storage locations for a subset of a table's rows. An unpartitioned table is one null day."""

    folders: Sequence[str] = ()
    streamed: SinkSnapshot = SinkSnapshot()

    def days(self) -> set[date | None]:
        return {*map(_parse_partition_date, self.folders), *self.streamed.files}

    def unmerged_days(self) -> set[date | None]:
        """Return the days whose data is not entirely the output of a single compaction."""
        load_folders = (folder for folder in self.folders if folder.startswith(LOADED))
        return {
            *map(_parse_partition_date, load_folders),
            *_days_with_multiple_folders(self.folders),
            *self.streamed.files,
        }


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    schema: dict | None = None
    folders: Sequence[str] = ()
    positions: dict[str, int] = field(default_factory=dict)
    partition_by: str | None = None
    cluster_by: Sequence[str] = ()
    released: dict[str, int] = field(default_factory=dict)
    compression: str | None = None


class Table:
    """A table owned by one job. Retention and compaction may run while a stream appends to it."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.spec = spec
        self._log = VersionLog(spark, f"{path}/versions")
        self._sink = f"{path}/stream"
        self._listed: tuple[int, DataFrame] | None = None

    def exists(self) -> bool:
        return self._current().number > 0

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the returned rows."""
        version = self._current()
        if version.schema is None:
            raise FileNotFoundError(f"no table at {self.path}")
        if self._listed is None or self._listed[0] != version.number:
            self._listed = version.number, self._read(version.schema, version.folders)
        return _union_streamed_rows(self._listed[1], self._streamed(version))

    def stored_spec(self) -> TableSpec:
        """Return the table's spec with the layout recorded in its latest version."""
        version = self._current()
        return replace(
            self.spec,
            partition_by=version.partition_by,
            cluster_by=tuple(version.cluster_by),
            compression=version.compression,
        )

    def holdings(self, days: Days | None = None) -> RowLocations:
        """Return the current storage locations for ``days``, or for the whole table."""
        version = self._current()
        if days is None:
            return RowLocations(version.folders, self._streamed(version))
        folders = [
            folder
            for folder in version.folders
            if _parse_partition_date(folder) in days
        ]
        return RowLocations(
            folders, self._streamed(version).on(version.partition_by, days)
        )

    def days(self) -> set[date | None]:
        return self.holdings().days()

    def folders(self) -> list[str]:
        """Return the paths of the folders and streamed files in the current snapshot."""
        locations = self.holdings()
        streamed_files = (
            file for files in locations.streamed.files.values() for file in files
        )
        return [*map(self._location, locations.folders), *streamed_files]

    def unused_folders(self) -> list[str]:
        """Return replaced, expired or uncommitted folders that can be cleaned up.

        Call only when no job is writing, since an in-progress write is also uncommitted.
        """
        all_folders, locations = (
            glob_names(self.spark, self._location("write=*")),
            self.holdings(),
        )
        if self.spec.partition_by:
            all_folders = [
                folder
                for write_folder in all_folders
                for folder in self._day_folders(write_folder) or [write_folder]
            ]
        active_batches = (
            file.split("/")[-3:-1]
            for files in locations.streamed.files.values()
            for file in files
        )
        batch_folders = set(glob_names(self.spark, f"{self._sink}/*=*/*=*", 2))
        return [
            *map(self._location, sorted(set(all_folders) - set(locations.folders))),
            *(
                f"{self._sink}/{name}"
                for name in sorted(batch_folders - set(map("/".join, active_batches)))
            ),
        ]

    def position(self, writer: str) -> int | None:
        """Return the last committed position of ``writer``, if it is tracked."""
        return self._current().positions.get(writer)

    def has_applied(self, load_id: LoadId) -> bool:
        position = self.position(load_id.writer)
        return position is not None and position >= load_id.position

    def has_streamed(self) -> bool:
        return has_batches(self.spark, self._sink)

    def stream_writer(self, rows: DataFrame) -> DataStreamWriter:
        """Return an exactly-once writer that appends a stream to this date-partitioned table."""
        self.ensure(rows.schema)
        return sink_writer(rows, self._sink, self.spec.partition_by)

    def ensure(self, schema: StructType) -> Self:
        """Create the table if needed and add any missing columns, without writing rows."""
        self._commit(schema)
        return self

    def replace(self, rows: DataFrame, load_id: LoadId | None = None) -> None:
        """Overwrite the table with ``rows``, resetting its schema and load history."""
        self._commit(
            rows.schema, self._write(rows), self.holdings(), load_id, afresh=True
        )

    def replace_with_files(self, schema: StructType, folder: str | None) -> None:
        """Overwrite the table with a Parquet ``folder`` written by this run, or empty it if None."""
        added_folders = [f"{LOADED}{uuid.uuid4().hex}"] if folder else []
        if folder:
            move_folder(self.spark, folder, self._location(added_folders[0]))
        self._commit(schema, added_folders, self.holdings(), afresh=True)

    def append(self, rows: DataFrame, load_id: LoadId | None = None) -> None:
        """Append ``rows`` unless ``load_id`` was already applied. New columns are null in old rows."""
        self.replace_days(rows, (), load_id)

    def replace_days(
        self,
        rows: DataFrame,
        days: Days,
        load_id: LoadId | None = None,
        retained_rows: DataFrame | None = None,
    ) -> None:
        """Atomically drop the ``days`` partitions and add ``rows``. Other files are untouched.

        ``retained_rows`` are rows read from those partitions that must be preserved. They are
        already partitioned by day, so they are written back without a shuffle.
        """
        if load_id is None or not self.has_applied(load_id):
            stale_locations = self.holdings(days) if days else RowLocations()
            rewritten_folders = (
                self._write_distributed(retained_rows) if retained_rows and days else []
            )
            self._commit(
                rows.schema,
                [*rewritten_folders, *self._write(rows)],
                stale_locations,
                load_id,
            )

    def overwrite_days(self, rows: DataFrame) -> None:
        """Overwrite only the days present in ``rows`` (dynamic partition overwrite)."""
        written_folders = self._write(rows)
        self._commit(
            rows.schema,
            written_folders,
            self.holdings(set(map(_parse_partition_date, written_folders))),
        )

    def drop_days(self, days: Days) -> None:
        self._commit(StructType(), removed=self.holdings(days))

    def merge(
        self,
        locations: RowLocations,
        repartition: Callable[[DataFrame], DataFrame],
        passes: int = 1,
    ) -> None:
        """Compact ``locations`` into one file per day and Spark partition after ``repartition``.

        The new files are committed only if their checksums match the source rows. The source
        checksum is observed while ``repartition`` scans the rows, which it does ``passes`` times.
        """
        schema = self._current().schema
        observation = Observation()
        rows = _union_streamed_rows(
            self._read(schema, locations.folders), locations.streamed
        )
        hashed_rows = rows.withColumn(ROW_HASH, row_hash()).observe(
            observation, *checksum_aggregates(F.col(ROW_HASH))
        )
        written_folders = self._write_distributed(
            repartition(hashed_rows).drop(ROW_HASH), MERGED
        )
        partition_col = (
            F.col(self.spec.partition_by) if self.spec.partition_by else F.lit(None)
        )
        output_checksums = daily_checksums(
            self._read(schema, written_folders), partition_col
        )
        # A retried task may be observed twice, so confirm any mismatch against the source files.
        if not _checksums_match(
            output_checksums, observation, passes
        ) and output_checksums != daily_checksums(rows, partition_col):
            raise RuntimeError(f"merging would have changed the rows of {self.path}")
        self._commit(StructType(), written_folders, locations)

    def merge_recent_loads(self) -> None:
        """Compact each day's appends since its last compaction, without checking file sizes."""
        load_folders = [
            folder for folder in self._current().folders if folder.startswith(LOADED)
        ]
        if days := _days_with_multiple_folders(load_folders):
            locations = RowLocations(
                [
                    folder
                    for folder in load_folders
                    if _parse_partition_date(folder) in days
                ]
            )
            partition_cols = [self.spec.partition_by] if self.spec.partition_by else []
            self.merge(locations, lambda rows: rows.hint("rebalance", *partition_cols))

    def _current(self) -> _TableVersion:
        return _TableVersion(**(self._log.latest() or {}))

    def _streamed(self, version: _TableVersion) -> SinkSnapshot:
        if not version.partition_by or not has_sink(self.spark, self._sink):
            return SinkSnapshot()
        schema = StructType.fromJson(version.schema)
        return SinkSnapshot.at(
            self.spark, self._sink, schema, version.partition_by, version.released
        )

    def _location(self, folder: str) -> str:
        return f"{self.path}/data/{folder}"

    def _read(self, schema: dict, folders: Sequence[str]) -> DataFrame:
        read_schema = StructType.fromJson(schema)
        if not folders:
            null_cols = (
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in read_schema
            )
            return self.spark.range(0).select(*null_cols)
        reader = self.spark.read.schema(read_schema).option(
            "basePath", f"{self.path}/data"
        )
        return reader.parquet(*map(self._location, folders)).select(*read_schema.names)

    def _write(self, rows: DataFrame) -> list[str]:
        partition_col = self.spec.partition_by
        cluster_cols = self.spec.cluster_by
        return self._write_distributed(
            repartition_by_day(rows, partition_col, cluster_cols)
            if partition_col
            else rows
        )

    def _write_distributed(self, rows: DataFrame, kind: str = LOADED) -> list[str]:
        folder = f"{kind}{uuid.uuid4().hex}"
        partition_col = self.spec.partition_by
        if sort_cols := (
            [partition_col, *self.spec.cluster_by]
            if partition_col
            else self.spec.cluster_by
        ):
            rows = rows.sortWithinPartitions(*sort_cols)
        path = self._location(folder)
        rows.write.parquet(
            path, partitionBy=partition_col, compression=self.spec.compression
        )
        return self._day_folders(folder) if partition_col else [folder]

    def _day_folders(self, write_folder: str) -> list[str]:
        return glob_names(
            self.spark, self._location(f"{write_folder}/{self.spec.partition_by}=*"), 2
        )

    def _commit(
        self,
        columns: StructType,
        added_folders: Sequence[str] = (),
        removed: RowLocations = RowLocations(),
        load_id: LoadId | None = None,
        afresh: bool = False,
    ) -> None:
        base_version = self._current()
        removed_folders = set(removed.folders)
        if not removed_folders <= set(
            base_version.folders
        ) or removed.streamed.overlaps(base_version.released):
            raise WriteConflictError(
                f"another writer changed the same days of {self.path}"
            )
        schema = _merge_schema(None if afresh else base_version.schema, columns)
        positions = [] if afresh else list(base_version.positions.items())
        if load_id:
            positions = [
                *(entry for entry in positions if entry[0] != load_id.writer),
                load_id,
            ]
        if (
            afresh
            or added_folders
            or removed.days()
            or load_id
            or schema != base_version.schema
        ):
            version = _TableVersion(
                base_version.number + 1,
                schema,
                [
                    folder
                    for folder in (*base_version.folders, *added_folders)
                    if folder not in removed_folders
                ],
                dict(positions[-REMEMBERED_WRITERS:]),
                self.spec.partition_by,
                self.spec.cluster_by,
                base_version.released | removed.streamed.last_batches(),
                self.spec.compression,
            )
            self._log.add(version.number, asdict(version))


def _union_streamed_rows(
    batch_rows: DataFrame, sink_snapshot: SinkSnapshot
) -> DataFrame:
    return (
        batch_rows.unionByName(sink_snapshot.rows)
        if sink_snapshot.files
        else batch_rows
    )


def _checksums_match(
    checksums_by_day: dict[date | None, tuple], observation: Observation, passes: int
) -> bool:
    """Return True if the observed totals equal the summed daily checksums times ``passes``."""
    if not checksums_by_day:
        # Spark may optimise the observation out of a plan that produces no rows.
        return False
    row_count, hash_sum = (
        sum(map(int, values)) for values in zip(*checksums_by_day.values(), strict=True)
    )
    return observation.get == {"rows": passes * row_count, "total": passes * hash_sum}


def _parse_partition_date(folder: str) -> date | None:
    return parse_partition_date(folder.partition("/")[2])


def _days_with_multiple_folders(folders: Sequence[str]) -> Days:
    return {
        day
        for day, count in Counter(map(_parse_partition_date, folders)).items()
        if count > 1
    }


def _merge_schema(stored_schema: dict | None, incoming_schema: StructType) -> dict:
    """Return the stored schema plus any new incoming columns. Raise TypeError on a type change."""
    columns = (
        {column.name: column for column in StructType.fromJson(stored_schema)}
        if stored_schema
        else {}
    )
    for column in incoming_schema.toNullable():
        existing = columns.setdefault(
            column.name, StructField(column.name, column.dataType)
        )
        if existing.dataType != column.dataType:
            raise TypeError(
                f"cannot write {column.simpleString()} into {existing.simpleString()}"
            )
    return StructType(list(columns.values())).jsonValue()
