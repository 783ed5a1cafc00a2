"""TF-IDF weights for unigrams and bigrams."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earshot.functions.measures import row_count
from earshot.functions.numeric import fill_null
from earshot.functions.text import tokenize, append_bigrams
from earshot.operators.joins import lookup
from earshot.operators.ranking import top_n_rows
from earshot.plans.current import get_latest_episodes
from earshot.plans.warehouse.dimensions import read_podcasts
from earshot.session import materialize
from earshot.sources.raw import Source, read_table
from earshot.sources.tables import TableSpec
from earshot.sources.warehouse import Warehouse

PODCAST_VOCABULARY = TableSpec("gold", "podcast_vocabulary")

PODCAST_TERMS = 5000
EPISODE_TERMS = 100

# English words too common to distinguish between podcasts.
STOP_WORDS = tuple(
    "about and for from how in is it of on so the this to we why with".split()
)


def podcast_documents(podcasts: DataFrame) -> DataFrame:
    text = F.concat_ws(" ", "podcast_title", "podcast_description", "category")
    return podcasts.select("podcast_id", text.alias("text"))


def _count_sorted_terms(documents: DataFrame, key: str) -> DataFrame:
    """Run-length encode the sorted ``terms`` array into ``term`` and ``term_count`` rows.

    A groupBy would instead hold the terms of all of a task's documents in memory at once.
    """

    def is_run_end(index: Column) -> Column:
        return fill_null(F.get("terms", index) != F.get("terms", index + 1), True)

    def encode_run(run_end: Column, run_index: Column) -> Column:
        run_length = (run_end - fill_null(F.get("ends", run_index - 1), -1)).cast(
            "long"
        )
        return F.struct(
            F.get("terms", run_end).alias("term"), run_length.alias("term_count")
        )

    run_ends = F.filter(F.sequence(F.lit(0), F.array_size("terms") - 1), is_run_end)
    return documents.withColumn("ends", run_ends).select(
        key, F.inline(F.transform("ends", encode_run))
    )


@dataclass(frozen=True)
class Corpus:
    """Document IDs (in column ``key``) and per-document term counts."""

    key: str
    documents: DataFrame
    counts: DataFrame

    @classmethod
    def of(
        cls, documents: DataFrame, key: str, stop_words: Sequence[str] = STOP_WORDS
    ) -> Self:
        """Build a corpus by counting terms per row. ``documents`` must have one row per key."""
        terms = F.sort_array(append_bigrams(F.col("words")))
        # Append a null sentinel term so documents can be counted without recomputing the input.
        counts = (
            documents.select(key, tokenize(F.col("text"), stop_words).alias("words"))
            .select(key, F.array_append(terms, None).alias("terms"))
            .transform(_count_sorted_terms, key)
        )
        materialized = materialize(counts, "terms")
        is_sentinel = F.col("term").isNull()
        return cls(
            key,
            materialized.filter(is_sentinel).select(key),
            materialized.filter(~is_sentinel),
        )

    def vocabulary(self, size: int) -> DataFrame:
        """Return the ``size`` most frequent terms with their index, document count and IDF."""
        totals = self.counts.groupBy("term").agg(
            F.sum("term_count").alias("occurrences"),
            F.count("*").alias("document_count"),
        )
        idf = 1 + F.ln((1 + row_count(self.documents)) / (1 + F.col("document_count")))
        return top_n_rows(totals, [F.desc("occurrences"), "term"], size).select(
            (F.col("rank") - 1).alias("term_index"),
            "term",
            "document_count",
            idf.alias("idf"),
        )

    def weights(self, vocabulary: DataFrame) -> DataFrame:
        """Return L2-normalized TF-IDF weights, one row per document and vocabulary term in it.

        Each window partition holds one document's terms, so it is bounded by the vocabulary size.
        """
        tf_idf = F.col("term_count") * F.col("idf")
        l2_norm = F.sqrt(F.sum(tf_idf * tf_idf).over(Window.partitionBy(self.key)))
        return lookup(self.counts, vocabulary, ["term"], "inner").select(
            self.key,
            "term",
            "term_index",
            "term_count",
            "document_count",
            (tf_idf / l2_norm).alias("weight"),
        )


def read_podcast_corpus(
    spark: SparkSession, source: Source, stop_words: Sequence[str] = STOP_WORDS
) -> Corpus:
    return Corpus.of(
        podcast_documents(read_podcasts(spark, source)), "podcast_id", stop_words
    )


def podcast_term_weights(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str | None = None,
    *,
    stop_words: Sequence[str] = STOP_WORDS,
    vocabulary_size: int = PODCAST_TERMS,
) -> DataFrame:
    """Compute TF-IDF for each podcast's title, description and category; publish the vocabulary."""
    corpus = read_podcast_corpus(spark, source, stop_words)
    warehouse = Warehouse(spark, warehouse_dir)
    vocabulary = warehouse.publish(
        PODCAST_VOCABULARY, corpus.vocabulary(vocabulary_size)
    )
    return corpus.weights(vocabulary).drop("term_index")


def episode_term_weights(
    spark: SparkSession,
    source: Source,
    *,
    stop_words: Sequence[str] = STOP_WORDS,
    vocabulary_size: int = EPISODE_TERMS,
) -> DataFrame:
    """Compute TF-IDF for episode titles and descriptions, using the top 100 terms by default."""
    episodes = get_latest_episodes(read_table(spark, source, "rss_episodes"))
    text = F.concat_ws(" ", "title", "description")
    corpus = Corpus.of(
        episodes.select("episode_id", text.alias("text")), "episode_id", stop_words
    )
    vocabulary = materialize(corpus.vocabulary(vocabulary_size), "vocabulary")
    return corpus.weights(vocabulary).drop("term_index")
