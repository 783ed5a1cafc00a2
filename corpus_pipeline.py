"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the corpus directory. All stages
except the last preserve the input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.corpus import read_corpus, shuffle_cleanup, materialize_to_storage
from earshot.llm.jobs import MIX_CONFIG, is_held_out
from earshot.llm.language import fit_language_model
from earshot.llm.mixing import resample_documents
from earshot.llm.near_duplicates import drop_near_duplicates
from earshot.llm.packing import pack_texts
from earshot.llm.personal_data import mask_personal_data
from earshot.sources.tables import TableSpec
from earshot.sources.warehouse import Warehouse


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the language ID model, including any that contain no letters."""
    model = fit_language_model(docs.filter(~is_held_out()))
    return docs.filter(~model.identify(F.col("text")).rejected)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop repeated rows and exact or near duplicates, keeping one lowest-ID row per group."""
    return drop_near_duplicates(docs)


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder labels and recompute ``n_chars``. No rows are dropped."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the target source weights."""
    return resample_documents(docs, MIX_CONFIG)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the words of all document copies into sequences. Each segment includes its text."""
    return pack_texts(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("near_dedup", deduplicate_documents),
    ("pii", mask),
    ("mixing", mix),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_storage(stage(spark, docs, sf_dir), name)
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, run_dir: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage to the table ``corpus/<stage>`` under ``run_dir``.

    A rerun resumes from the first incomplete stage. Existing checkpoints are reused without
    validation, so use a new ``run_dir`` when the corpus or settings change.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    warehouse = Warehouse(spark, run_dir)
    for name, stage in STAGES:
        table = warehouse.table(TableSpec("corpus", name))
        if not table.exists():
            stage_df = stage(spark, docs, sf_dir)
            with shuffle_cleanup(spark):
                table.replace(stage_df)
        docs = table.read()
    return docs
