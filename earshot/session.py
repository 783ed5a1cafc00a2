"""Spark session setup, shared scratch storage and concurrent job submission."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earshot.sources.files import resolve_path

T = TypeVar("T")
R = TypeVar("R")

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Thousands of generated classes would fill the default code cache.
    "spark.driver.defaultJavaOptions": "-XX:ReservedCodeCacheSize=1g",
    # Streams and backfills run the same plans repeatedly, so keep their compiled code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # This threshold uses runtime statistics, so it can be well above the estimate-based one.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    # The legacy INT96 encoding has no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Listing a year of daily partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "400",
    # Checkpoint only each micro-batch's state changes instead of whole RocksDB files.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Use RocksDB on a cluster, where streaming state may exceed executor memory.
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Paths of the intermediate results that the innermost ``cleanup_intermediates`` will delete.
_intermediates: ContextVar[list[str]] = ContextVar("intermediates")


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. Job results do not depend on them.

    Both ``settings`` and any ``spark-submit`` configuration override the SQL defaults.
    """
    builder = SparkSession.builder.appName("earshot").config(map=STARTUP_SETTINGS)
    builder = builder.config(map=settings or {})
    spark = (builder.master(master) if master else builder).getOrCreate()
    overrides = dict(spark.sparkContext.getConf().getAll()) | (settings or {})
    defaults = (
        SQL_DEFAULTS
        if _is_local(spark)
        else SQL_DEFAULTS | {STATE_STORE_PROVIDER_KEY: ROCKSDB_STATE_STORE_PROVIDER}
    )
    for key in defaults.keys() - overrides.keys():
        spark.conf.set(key, defaults[key])
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory, which survives executor loss.

    Only a local session may leave it unset, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="earshot-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's checkpoint subdirectory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/earshot-{app_id}/{label}-{uuid.uuid4().hex}"


def intermediate_path(spark: SparkSession, label: str) -> str:
    """Return a scratch path for data that can be deleted once the job's output is written."""
    path = scratch_path(spark, label)
    _intermediates.get([]).append(path)
    return path


@contextmanager
def cleanup_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate results written within this context.

    A DataFrame returned by a job may still depend on them, so write or show it before exiting.
    """
    paths: list[str] = []
    token = _intermediates.set(paths)
    try:
        yield
    finally:
        _intermediates.reset(token)
        for path in paths:
            file_system, hadoop_path = resolve_path(spark, path)
            file_system.delete(hadoop_path, True)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics for choosing a join strategy.
    """
    spark = rows.sparkSession
    path = intermediate_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Keep ``rows`` cached for several actions. Lost blocks are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def persisted_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``persisted``, but on the executors' disks only, so ``rows`` need not fit in memory."""
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a run summary, without needing a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession,
    action: Callable[[T], R],
    items: Iterable[T],
    max_workers: int = 8,
) -> list[R]:
    """Run the Spark jobs of each ``action(item)`` concurrently; return results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        tasks = ((inheritable_thread_target(spark)(action), item) for item in items)
        futures = [pool.submit(copy_context().run, *task) for task in tasks]
        return [future.result() for future in futures]
