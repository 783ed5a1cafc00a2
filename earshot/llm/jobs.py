"""Jobs that apply each corpus operator to its full input table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.corpus import read_corpus, words
from earshot.llm.identifiers import HIGH_CONFIDENCE_KINDS
from earshot.llm.language import fit_language_model, identify_languages
from earshot.llm.main_text import extract_main_text
from earshot.llm.mixing import MixConfig, mix_sources
from earshot.llm.near_duplicates import cluster_near_duplicates
from earshot.llm.packing import pack_sequences
from earshot.llm.passages import remove_repeated_passages
from earshot.llm.personal_data import find_personal_data
from earshot.llm.quality import apply_quality_rules
from earshot.llm.url_rules import ALLOW, BLOCK, SiteRule, apply_url_rules
from earshot.llm.vector_search import is_finite, top_inner_products
from earshot.sources.raw import Source

__all__ = [
    "page_texts",
    "url_verdicts",
    "document_languages",
    "quality_verdicts",
    "near_duplicate_groups",
    "deduplicated_passages",
    "personal_data_spans",
    "nearest_embeddings",
    "source_mix",
    "packed_sequences",
]

SITE_RULES = (
    SiteRule(ALLOW, "com"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
)
MIX_CONFIG = MixConfig(weights=(5, 2, 1), budget=1.0, max_repeats=3)
QUANTIZATION_STEPS = 1024
QUERY_STRIDE = 100


def is_held_out() -> Column:
    """Flag the one third of documents held out from language model training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def quality_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Apply quality rules that reject at most 5% of the good documents in each language."""
    quality_df = apply_quality_rules(
        *(read_corpus(spark, source, name) for name in ("documents", "labels"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    reason_cols = ["stratum", "step", "failed_rules"]
    return quality_df.select("doc_id", *count_cols, "base_failed", "kept", *reason_cols)


def personal_data_spans(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's PII spans, with counts and a hash of the high-confidence spans."""

    def serialize_spans(spans_col: str) -> Column:
        formatted = F.transform(
            spans_col, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span.kind == kind)).cast("long")

    pii_df = find_personal_data(read_corpus(spark, source, "documents"))
    return pii_df.withColumn(
        "base", F.filter("spans", lambda span: span.certain)
    ).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in HIGH_CONFIDENCE_KINDS),
        F.sha2(serialize_spans("base"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def document_languages(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the corpus."""
    docs_df = read_corpus(spark, source, "documents")
    predictions_df = identify_languages(
        docs_df, fit_language_model(docs_df.filter(~is_held_out()))
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def deduplicated_passages(spark: SparkSession, source: Source) -> DataFrame:
    """Remove 13-word passages that occur in an earlier document and hash the remaining text."""
    deduped_df = remove_repeated_passages(
        read_corpus(spark, source, "documents"), window=13
    )
    digest = F.sha2(F.array_join(words(F.col("text")), " "), 256)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def url_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Allow or block each page using the site rules, falling back to the wildcard blocklist."""
    return apply_url_rules(read_corpus(spark, source, "pages"), SITE_RULES)


def near_duplicate_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Assign documents to near-duplicate clusters and flag the one to keep in each cluster."""
    clusters_df = cluster_near_duplicates(read_corpus(spark, source, "documents"))
    return clusters_df.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def nearest_embeddings(spark: SparkSession, source: Source) -> DataFrame:
    """Find the 10 nearest neighbors of every 100th vector by quantized inner product."""
    quantized = F.transform(
        "embedding", lambda x: F.floor(QUANTIZATION_STEPS * x.cast("double"))
    )
    vectors_df = read_corpus(spark, source, "embeddings").filter(
        is_finite(F.col("embedding"))
    )
    vectors_df = vectors_df.select("vec_id", quantized.alias("embedding"))
    return top_inner_products(
        vectors_df.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors_df, k=10
    )


def source_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return the number of words each document contributes to a source mix weighted 5:2:1."""
    return mix_sources(read_corpus(spark, source, "documents"), MIX_CONFIG).documents


def packed_sequences(spark: SparkSession, source: Source) -> DataFrame:
    """Pack all document words into sequences of 512, 1024, 2048 or 4096 words."""
    return pack_sequences(read_corpus(spark, source, "documents"))


def page_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the main text of each page."""
    texts_df = extract_main_text(read_corpus(spark, source, "pages"))
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))
