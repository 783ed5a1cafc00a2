"""Mix sources according to target weights, in fixed-size token blocks.

Blocks are allocated to sources shard by shard with the Sainte-Laguë method, so every shard has the
target proportions and rounding errors do not accumulate. Each source is treated as a circular
buffer of documents in seeded random order, and its quotas read consecutive blocks from a seeded
start offset. No token repeats until its source is exhausted, and at most two documents per source
are partially sampled.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.numeric import integer_divide
from earshot.llm.apportionment import allocate_capped_shares, sainte_lague
from earshot.llm.corpus import (
    explode_range,
    materialize_to_storage,
    replicate_rows,
    word_count,
)
from earshot.operators.joins import null_safe_join
from earshot.operators.ordered import with_running_totals

# Allocation is accurate to about one block per source, so the block size is reduced until every
# source gets at least this many blocks.
BLOCKS_PER_SOURCE = 200

# Bin width, in tokens, for the range join between documents and quotas.
RANGE_JOIN_BIN_TOKENS = 1 << 16


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``weights`` is either a mapping from source to weight (missing sources get 0) or a sequence
    that is cycled over the sources in code point order, nulls last. The mix has ``budget`` times
    the corpus token count and uses each token at most ``max_repeats`` times. One row per source
    is collected and broadcast; exceeding ``max_sources`` raises an error.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: int = 3
    block_tokens: int = 1024
    shard_tokens: int = 1 << 24
    seed: int = 0
    max_sources: int = 200_000

    def weights_of(self, sources: list[str | None]) -> np.ndarray:
        if isinstance(self.weights, Mapping):
            return np.array(
                [self.weights.get(source, 0) for source in sources], np.float64
            )
        return np.resize(np.array(self.weights, np.float64), len(sources))


@dataclass(frozen=True)
class MixResult:
    """The result of ``mix_sources``.

    - ``quotas``: the number of ``blocks`` of size ``block_tokens`` per source and ``shard``.
    - ``excerpts``: the document token ranges, ``start`` to ``end``, assigned to each shard.
    - ``documents``: each input row with its source's ``target`` and the tokens ``taken`` from it.
    """

    block_tokens: int
    quotas: DataFrame
    excerpts: DataFrame
    documents: DataFrame


def mix_sources(
    docs: DataFrame, config: MixConfig, size: Column | None = None
) -> MixResult:
    """Select token ranges from each document. ``size`` is its token count (default: word count).

    Null is treated as a regular source. Null and empty texts have size 0 and are never sampled.
    Duplicate rows are counted and sampled separately. Allocation ties go to the earlier source.
    Other columns are ignored. The result depends only on the input rows and the config.
    """
    size = (
        word_count(F.col("text"))
        if size is None
        else F.greatest(size.cast("long"), F.lit(0))
    )
    doc_sizes = docs.select(
        "doc_id", F.col("source").cast("string"), size.alias("size")
    )
    doc_sizes = materialize_to_storage(
        doc_sizes.groupBy("doc_id", "source", "size").agg(F.count("*").alias("n")),
        "sizes",
    )
    sources = _collect_source_sizes(doc_sizes, config.max_sources)

    source_sizes = sources["source_size"].to_numpy()
    weights = config.weights_of(sources["source"].to_pylist())
    targets = allocate_capped_shares(
        config.budget * source_sizes.sum(), weights, config.max_repeats * source_sizes
    )
    max_block_tokens = targets[targets > 0].min(initial=math.inf) / BLOCKS_PER_SOURCE
    block_tokens = max(int(min(config.block_tokens, max_block_tokens)), 1)
    start_blocks = np.random.default_rng(config.seed).integers(
        np.maximum(source_sizes // block_tokens, 1)
    )

    plan = {
        "party": np.arange(len(source_sizes)),
        "target": targets,
        "ring_start": start_blocks * block_tokens,
    }
    plan = pa.table({"source": sources["source"], "source_size": source_sizes, **plan})
    plan = F.broadcast(docs.sparkSession.createDataFrame(plan))
    doc_offsets = materialize_to_storage(
        _with_source_offsets(null_safe_join(doc_sizes, plan, ["source"]), config),
        "rings",
    )
    quotas = _compute_shard_quotas(
        docs.sparkSession, targets, block_tokens, config.shard_tokens
    )
    excerpts = _select_excerpts(doc_offsets, quotas, block_tokens, config.max_repeats)

    join_keys = ["party", "offset", "size"]
    sampled_tokens = excerpts.groupBy(*join_keys).agg(
        F.sum(F.col("end") - F.col("start")).alias("taken")
    )
    documents = doc_offsets.join(sampled_tokens, join_keys, "left").fillna(0, "taken")
    return MixResult(
        block_tokens,
        quotas.join(plan, "party").select("shard", "source", "blocks"),
        excerpts.select("shard", "source", "doc_id", "start", "end"),
        documents.select("doc_id", "size", "source_size", "target", "taken", "source"),
    )


def resample_documents(
    docs: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Replicate each row of ``docs``, with all columns, as many times as the mix samples it.

    Texts are never split: the one or two partially sampled documents per source are rounded to
    whole copies. Rows with the same id get the same number of copies.
    """
    num_copies = (
        F.round(F.try_divide(F.sum("taken"), F.sum("size"))).cast("long").alias("times")
    )
    copy_counts = (
        mix_sources(docs, config, size).documents.groupBy("doc_id").agg(num_copies)
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    return replicate_rows(
        null_safe_join(rows, copy_counts, ["doc_id"]), F.col("times")
    ).select("row.*")


def _collect_source_sizes(doc_sizes: DataFrame, max_sources: int) -> pa.Table:
    totals = doc_sizes.groupBy("source").agg(
        F.sum(F.col("size") * F.col("n")).alias("source_size")
    )
    sources = totals.limit(max_sources + 1).toArrow()
    if sources.num_rows > max_sources:
        raise ValueError(
            f"there are more than {max_sources} sources; raise max_sources"
        )
    return sources.sort_by("source", null_placement="at_end")


def _with_source_offsets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Add each row's token ``offset`` within its source. Large sources are summed in parallel."""
    with_sort_key = doc_sizes.withColumn(
        "draw", F.xxhash64("doc_id", F.lit(config.seed))
    )
    tokens = F.col("size") * F.col("n")
    totals = with_running_totals(
        with_sort_key, ["party"], ["draw", "doc_id", "size"], tokens
    )
    offset = F.col("running_total") - (F.col("copy") + 1) * F.col("size")
    doc_offsets = replicate_rows(totals, F.col("n")).withColumn("offset", offset)
    return doc_offsets.drop("n", "copy", "draw", "running_total", "key_total")


def _compute_shard_quotas(
    spark: SparkSession, targets: np.ndarray, block_tokens: int, shard_tokens: int
) -> DataFrame:
    """Compute each source's ``blocks`` per shard and its total in earlier shards (``before``)."""
    total_blocks = round(targets.sum() / block_tokens)
    blocks_per_shard = max(shard_tokens // block_tokens, 1)

    def allocate_blocks(batches):
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            prior_blocks = sainte_lague(targets, shard * blocks_per_shard)
            blocks = (
                sainte_lague(targets, min((shard + 1) * blocks_per_shard, total_blocks))
                - prior_blocks
            )
            source_ids = np.flatnonzero(blocks)
            columns = [
                np.full(len(source_ids), shard),
                source_ids,
                prior_blocks[source_ids],
                blocks[source_ids],
            ]
            yield pa.record_batch(columns, ["shard", "party", "before", "blocks"])

    num_shards = math.ceil(total_blocks / blocks_per_shard)
    num_partitions = max(min(num_shards, spark.sparkContext.defaultParallelism), 1)
    schema = "shard long, party long, before long, blocks long"
    return spark.range(0, num_shards, 1, num_partitions).mapInArrow(
        allocate_blocks, schema
    )


def _select_excerpts(
    doc_offsets: DataFrame, quotas: DataFrame, block_tokens: int, max_repeats: int
) -> DataFrame:
    """Intersect each epoch's document ranges with the shard quotas using a binned range join."""

    def explode_bins(start_col: str, end_col: str) -> Column:
        bin_bounds = (
            integer_divide(pos, RANGE_JOIN_BIN_TOKENS)
            for pos in (F.col(start_col), F.col(end_col) - 1)
        )
        return F.explode(F.sequence(*bin_bounds))

    source_size = F.col("source_size")
    doc_ranges = (
        doc_offsets.withColumn("lap", explode_range(max_repeats + 1))
        .withColumn(
            "at", F.col("offset") - F.col("ring_start") + F.col("lap") * source_size
        )
        .withColumn("first", F.greatest("at", F.lit(0)))
        .withColumn(
            "last", F.least(F.col("at") + F.col("size"), max_repeats * source_size)
        )
        .filter(F.col("first") < F.col("last"))
        .withColumn("stretch", explode_bins("first", "last"))
    )
    quota_ranges = (
        quotas.withColumn("low", F.col("before") * block_tokens)
        .withColumn("high", F.col("low") + F.col("blocks") * block_tokens)
        .withColumn("stretch", explode_bins("low", "high"))
    )
    start = F.greatest("first", "low")
    end = F.least("last", "high")
    return (
        doc_ranges.join(quota_ranges, ["party", "stretch"])
        .filter(
            (start < end)
            & (integer_divide(start, RANGE_JOIN_BIN_TOKENS) == F.col("stretch"))
        )
        .withColumns({"start": start - F.col("at"), "end": end - F.col("at")})
    )
