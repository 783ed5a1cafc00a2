"""Corpus table schemas and shared helpers for reading, tokenization and materialization."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.session import materialize
from earshot.sizing import register_shuffle_input
from earshot.sources.raw import Source, table_path

# Expected input table schemas. Extra columns are allowed.
SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Words are delimited by ASCII whitespace only.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"

COPIES_PER_CHUNK = 1 << 16

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(spark: SparkSession, source: Source, table_name: str) -> DataFrame:
    if isinstance(source, Mapping):
        return source[table_name]
    return register_shuffle_input(spark.read.parquet(table_path(source, table_name)))


def words(text: Column) -> Column:
    """Split text into words. Null text produces an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def hash_bucket(keys: list[Column | str], num_buckets: Column | int) -> Column:
    """Hash ``keys`` to a bucket in ``[0, num_buckets)``. Deterministic across task retries."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets))


def explode_range(count: Column | int) -> Column:
    """Generate one row per integer from 0 to ``count`` - 1. ``count`` must be positive."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count) - 1))


def replicate_rows(df: DataFrame, count: Column) -> DataFrame:
    """Repeat each row ``count`` times, indexed by ``copy``, in two explodes to bound array size."""
    chunk_offset = F.col("_batch") * COPIES_PER_CHUNK
    return (
        df.filter(count > 0)
        .withColumn("_batch", explode_range(F.ceil(count / COPIES_PER_CHUNK)))
        .withColumn(
            "copy",
            explode_range(F.least(count - chunk_offset, F.lit(COPIES_PER_CHUNK))),
        )
        .withColumn("copy", chunk_offset + F.col("copy"))
        .drop("_batch")
    )


@contextmanager
def shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to delete shuffle files as soon as each write completes.

    A multi-step job then only needs enough local disk for its largest step.
    """
    conf = spark.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_to_storage(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to shared storage and clean up the shuffle files used to compute it."""
    with shuffle_cleanup(df.sparkSession):
        return materialize(df, label)
