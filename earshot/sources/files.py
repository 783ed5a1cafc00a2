"""Helpers for small metadata files on any Hadoop-compatible file system."""

import json
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class WriteConflictError(RuntimeError):
    """A concurrent writer committed first. Nothing was changed, and the write can be retried."""


def _path_class(spark: SparkSession):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")


def resolve_path(spark: SparkSession, path: str):
    hadoop_path = _path_class(spark)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def move_folder(spark: SparkSession, path: str, target: str) -> None:
    file_system, target_path = resolve_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(resolve_path(spark, path)[1], target_path):
        raise OSError(f"could not move {path} to {target}")


def glob_names(spark: SparkSession, pattern: str, components: int = 1) -> list[str]:
    """Return the trailing components of each path that matches the glob pattern."""
    file_system, glob_path = resolve_path(spark, pattern)
    paths = (
        status.getPath().toString()
        for status in file_system.globStatus(glob_path) or []
    )
    return ["/".join(path.split("/")[-components:]) for path in paths]


class VersionLog:
    """A directory of sequentially versioned JSON records, each committed atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self._file_system, self._folder = resolve_path(spark, folder)
        self._path = _path_class(spark)
        self._newest: tuple[int, dict | None] = (0, None)

    def latest(self) -> dict | None:
        """Return the latest record. Streams add thousands a day, so the log is listed only once."""
        cached_version, record = self._newest
        version = cached_version or self._last_listed()
        while self._file_system.exists(self._record(version + 1)):
            version += 1
        if version > cached_version:
            with closing(self._file_system.open(self._record(version))) as stream:
                record = json.loads(stream.readAllBytes())
            self._newest = version, record
        return record

    def add(self, version: int, record: dict) -> None:
        final_path = self._record(version)
        temp_path = self._path(self._folder, f"{uuid.uuid4().hex}.draft")
        with closing(self._file_system.create(temp_path, False)) as stream:
            stream.write(json.dumps(record).encode())
        if self._file_system.exists(final_path) or not self._file_system.rename(
            temp_path, final_path
        ):
            raise WriteConflictError(f"another writer committed {final_path}")

    def _last_listed(self) -> int:
        sorted_statuses = self._file_system.globStatus(
            self._path(self._folder, "*.json")
        )
        latest_filename = (
            sorted_statuses[-1].getPath().getName() if sorted_statuses else "0"
        )
        return int(latest_filename.removesuffix(".json"))

    def _record(self, version: int):
        return self._path(self._folder, f"{version:010d}.json")
