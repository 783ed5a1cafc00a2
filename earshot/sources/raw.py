"""Readers and input validation for raw tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earshot.sizing import register_shuffle_input
from earshot.sources.files import path_exists
from earshot.sources.schemas import RAW_SCHEMAS

# A directory of ``<table>.parquet`` files or directories, or a mapping of table name to DataFrame.
Source = str | Mapping[str, DataFrame]


def table_path(base_dir: str, name: str) -> str:
    return f"{str(base_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a raw table, using the declared schema for file sources."""
    if isinstance(source, Mapping):
        return register_shuffle_input(source[name])
    return register_shuffle_input(
        spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(source, name))
    )


def conform_to_raw_schema(df: DataFrame, name: str) -> DataFrame:
    """Select only the raw table's columns from ``df``, filling missing columns with nulls."""
    schema = StructType.fromDDL(RAW_SCHEMAS[name])
    missing_fields = (field for field in schema if field.name not in df.columns)
    null_cols = {
        field.name: F.lit(None).cast(field.dataType) for field in missing_fields
    }
    return df.withColumns(null_cols).select(*schema.names)


def has_prebuilt_table(source: Source, name: str) -> bool:
    """Return whether the source provides a prebuilt table that does not need to be derived."""
    return isinstance(source, Mapping) and name in source


def read_all_tables(spark: SparkSession, source: Source) -> dict[str, DataFrame]:
    """Return every table in the source, keyed by name."""
    if isinstance(source, Mapping):
        return dict(source)
    existing_tables = (
        name for name in RAW_SCHEMAS if path_exists(spark, table_path(source, name))
    )
    return {name: read_table(spark, source, name) for name in existing_tables}


def stream_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a raw table as a stream that processes each new file once."""
    if isinstance(source, Mapping):
        return source[name]
    # A streaming source path must be a directory, but a glob can also match a single file.
    return spark.readStream.schema(RAW_SCHEMAS[name]).parquet(
        table_path(source, f"{{{name}}}")
    )


def require_tables(spark: SparkSession, source: Source, names: Iterable[str]) -> None:
    if isinstance(source, Mapping):
        missing = [name for name in names if name not in source]
    else:
        missing = [
            name for name in names if not path_exists(spark, table_path(source, name))
        ]
    if missing:
        raise FileNotFoundError(f"missing input tables: {', '.join(missing)}")


def require_columns(
    spark: SparkSession, source: Source, name: str, columns: Iterable[str]
) -> None:
    """Raise if any of ``columns`` is missing; a declared schema would silently read it as null."""
    if isinstance(source, Mapping):
        existing_cols = source[name].columns
    else:
        existing_cols = spark.read.parquet(table_path(source, name)).columns
    missing = [column for column in columns if column not in existing_cols]
    if missing:
        raise ValueError(f"{name} lacks required columns: {', '.join(missing)}")
