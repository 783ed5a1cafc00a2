"""Find and remove passages shared between documents by doubling the window length at each level.

A window can only be shared if both its halves are. Each level therefore keeps only the passages
made of shared windows, and the next level searches those with windows twice as long, until no
candidates remain or the target length is reached.

Within a level, documents are hash-partitioned into blocks of a few megabytes. Each block looks up
each of its distinct windows once, however often it occurs, and gets a one-byte status back. This
avoids skew: a passage found in a third of all documents is looked up only once per block.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count, takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from earshot.llm.arrays import offsets, segment_ids, run_bounds
from earshot.llm.batches import to_blobs, from_blobs, iter_slices
from earshot.llm.corpus import hash_bucket, materialize_to_storage
from earshot.llm.words import TokenizedTexts

# Block size scales with the square root of the corpus size, so each request to a bucket still
# batches many keys.
BLOCK_BYTES_RANGE = (2 << 20, 32 << 20)
TEXT_BYTES_PER_REQUEST = 256
BLOCKS_PER_BUCKET = 4

# ``version`` distinguishes texts with the same id. Positions are word offsets, ``end`` exclusive.
# A row with text is a run of shared windows. A null text marks a run found in an earlier document.
PASSAGE_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "version", "start", "end"], pa.int64())
    | {"text": pa.string()}
)
LOOKUP_REQUEST_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "block": pa.int64(),
        "keys": pa.binary(),
        "first_ids": pa.binary(),
    }
)
LOOKUP_RESPONSE_SCHEMA = pa.schema(
    {"block": pa.int64(), "bucket": pa.int64(), "verdicts": pa.binary()}
)
REMAINING_TEXT_TYPE = pa.struct({"text": pa.string(), "n_words": pa.int64()})

# Lookup status of a key: in no other block, in another block, or in an earlier document there.
UNIQUE, SHARED, PRECEDED = range(3)


class _BlockWindows:
    """The word windows of one block, with their distinct keys in a deterministic order."""

    def __init__(self, block: pa.Table, length: int, buckets: int):
        self.words = TokenizedTexts(block["text"])
        self.firsts, hashes = self.words.windows(length)
        self.rows = segment_ids(self.words.window_counts(length))
        self.doc_ids = block["doc_id"].to_numpy()[self.rows]

        self._by_hash = np.argsort(hashes)
        self._groups = run_bounds(hashes[self._by_hash])
        unique_indices = self._by_hash[self._groups[:-1]]
        # The bucket is a second, independent hash, so keys only need to be unique within a bucket.
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(self.words.hashes)]
        )
        starts = self.firsts[unique_indices]
        bucket_ids = (
            (prefix_sums[starts + length] - prefix_sums[starts]) % buckets
        ).astype(np.min_scalar_type(buckets))
        self._by_bucket = np.argsort(bucket_ids, kind="stable")
        self.buckets, self.keys = (
            bucket_ids[self._by_bucket],
            hashes[unique_indices[self._by_bucket]],
        )

    def doc_id_per_key(self, reducer: np.ufunc) -> np.ndarray:
        return reducer.reduceat(self.doc_ids[self._by_hash], self._groups[:-1])[
            self._by_bucket
        ]

    def key_of_each(self) -> np.ndarray:
        """Return each window's index into the distinct keys."""
        positions = np.empty(len(self.keys), np.int64)
        positions[self._by_bucket] = np.arange(len(positions))
        key_indices = np.empty(len(self.firsts), np.int64)
        key_indices[self._by_hash] = np.repeat(positions, np.diff(self._groups))
        return key_indices


@dataclass(frozen=True)
class _WindowMatcher:
    """The three steps of one level: build lookup requests, resolve them and extract passages.

    A level that only prefilters for the next sends 32-bit keys: collisions cause false positives
    but never false negatives. A ``deciding`` level sends 64-bit keys and their smallest doc_id.
    With fixed-size buckets, its false positive rate is about 1e-13 per window for any corpus.
    """

    length: int
    buckets: int
    deciding: bool

    @property
    def key_type(self) -> type:
        return np.uint64 if self.deciding else np.uint32

    def ask(self, block: pa.Table) -> pa.Table:
        windows = _BlockWindows(_sort_block(block), self.length, self.buckets)
        bounds = run_bounds(windows.buckets)
        buckets = windows.buckets[bounds[:-1]]
        keys = to_blobs(windows.keys.astype(self.key_type), bounds)
        first_ids = pa.nulls(len(buckets))
        if self.deciding:
            first_ids = to_blobs(windows.doc_id_per_key(np.minimum), bounds)
        block_ids = pa.repeat(block["block"][0], len(buckets))
        return pa.table(
            [buckets, block_ids, keys, first_ids], schema=LOOKUP_REQUEST_SCHEMA
        )

    def answer(self, requests: pa.Table) -> pa.Table:
        keys = from_blobs(requests["keys"], self.key_type)
        order = np.argsort(keys)
        group_bounds = run_bounds(keys[order])
        group_sizes = np.diff(group_bounds)
        statuses = np.full(len(keys), UNIQUE, np.uint8)
        statuses[order[np.repeat(group_sizes > 1, group_sizes)]] = SHARED
        if self.deciding:
            doc_ids = from_blobs(requests["first_ids"], np.int64)[order]
            min_doc_ids = np.repeat(
                np.minimum.reduceat(doc_ids, group_bounds[:-1]), group_sizes
            )
            statuses[order[doc_ids > min_doc_ids]] = PRECEDED
        request_offsets = offsets(
            pc.binary_length(requests["keys"]).to_numpy() // keys.itemsize
        )
        routing_columns = requests.select(["block", "bucket"]).columns
        return pa.table(
            [*routing_columns, to_blobs(statuses, request_offsets)],
            schema=LOOKUP_RESPONSE_SCHEMA,
        )

    def survivors(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        if not responses.num_rows:
            return PASSAGE_SCHEMA.empty_table()
        block = _sort_block(block)
        windows = _BlockWindows(block, self.length, self.buckets)
        statuses = from_blobs(responses.sort_by("bucket")["verdicts"], np.uint8)

        key_indices = windows.key_of_each()
        first_ids = windows.doc_id_per_key(np.minimum)
        is_shared = (statuses != UNIQUE) | (
            first_ids < windows.doc_id_per_key(np.maximum)
        )
        passages = [self._runs(block, windows, is_shared[key_indices], with_text=True)]
        if self.deciding:
            is_duplicate = (statuses[key_indices] == PRECEDED) | (
                first_ids[key_indices] < windows.doc_ids
            )
            passages.append(self._runs(block, windows, is_duplicate, with_text=False))
        return pa.concat_tables(passages)

    def _runs(
        self, block: pa.Table, windows: _BlockWindows, mask: np.ndarray, with_text: bool
    ) -> pa.Table:
        """Merge consecutive windows selected by ``mask`` into passages."""
        positions = windows.firsts[mask]
        rows = windows.rows[mask]
        bounds = run_bounds(positions - np.arange(len(positions)), rows)
        starts = positions[bounds[:-1]]
        ends = positions[bounds[1:] - 1] + self.length
        rows = rows[bounds[:-1]]
        shift = block["start"].to_numpy()[rows] - windows.words.bounds[rows]
        texts = (
            list(map(windows.words.passage, starts, ends))
            if with_text
            else [None] * len(rows)
        )
        key_columns = block.select(["doc_id", "version"]).take(rows).columns
        return pa.table(
            [*key_columns, starts + shift, ends + shift, texts], schema=PASSAGE_SCHEMA
        )


def _sort_block(block: pa.Table) -> pa.Table:
    return block.sort_by(
        [(name, "ascending") for name in ("doc_id", "version", "start")]
    )


def _find_shared_windows(
    candidates: DataFrame, length: int, deciding: bool, num_blocks: int
) -> DataFrame:
    matcher = _WindowMatcher(
        length, math.ceil(num_blocks / BLOCKS_PER_BUCKET), deciding
    )

    def group_by_block():
        # Both calls produce the same plan, so Spark shuffles the texts once and reads them twice.
        block = hash_bucket(["doc_id"], num_blocks).alias("block")
        return candidates.select("doc_id", "version", "start", "text", block).groupBy(
            "block"
        )

    requests = group_by_block().applyInArrow(
        lambda rows: matcher.ask(rows), from_arrow_schema(LOOKUP_REQUEST_SCHEMA)
    )
    responses = requests.groupBy("bucket").applyInArrow(
        lambda rows: matcher.answer(rows), from_arrow_schema(LOOKUP_RESPONSE_SCHEMA)
    )
    return (
        group_by_block()
        .cogroup(responses.groupBy("block"))
        .applyInArrow(
            lambda rows, response_rows: matcher.survivors(rows, response_rows),
            from_arrow_schema(PASSAGE_SCHEMA),
        )
    )


def _iter_passages_by_length(
    texts: DataFrame,
    lengths: Iterable[int],
    min_length: int,
    block_bytes: tuple[int, int],
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each window length with its shared passages until no candidates remain."""
    candidates = texts.dropna().withColumn("start", F.lit(0).cast("long"))
    for length in lengths:
        total_bytes = candidates.agg(F.sum(F.octet_length("text"))).first()[0]
        if not total_bytes:
            return
        target_block_bytes = math.sqrt(
            total_bytes * TEXT_BYTES_PER_REQUEST / BLOCKS_PER_BUCKET
        )
        num_blocks = math.ceil(total_bytes / np.clip(target_block_bytes, *block_bytes))
        passages = _find_shared_windows(
            candidates, length, length >= min_length, num_blocks
        )
        passages = materialize_to_storage(
            passages.where(F.col("end") - F.col("start") >= min_length), "passages"
        )
        yield length, passages
        candidates = passages.where(F.col("text").isNotNull())


def _doubling_lengths(length: int) -> Iterator[int]:
    if length < 1:
        raise ValueError("a window has at least one word")
    return (length << exponent for exponent in count())


def _select_versioned_texts(docs: DataFrame) -> DataFrame:
    text = F.make_valid_utf8(F.col("text").cast("string"))
    doc_id = F.col("doc_id").cast("long")
    return docs.select(doc_id, F.xxhash64(text).alias("version"), text.alias("text"))


def _empty_passages_df(docs: DataFrame) -> DataFrame:
    return docs.sparkSession.createDataFrame(PASSAGE_SCHEMA.empty_table())


def find_shared_passages(
    docs: DataFrame,
    min_length: int = 8,
    block_bytes: tuple[int, int] = BLOCK_BYTES_RANGE,
) -> DataFrame:
    """Find passages shared between documents, doubling the window until no candidates remain.

    For each ``length`` (``min_length``, twice that and so on), return one row per maximal passage
    (doc_id, start, end, text) in which every window of that length also occurs in another document.
    """
    levels = [(min_length, _empty_passages_df(docs))]
    levels += _iter_passages_by_length(
        _select_versioned_texts(docs),
        _doubling_lengths(min_length),
        min_length,
        block_bytes,
    )
    level_dfs = (
        passages.withColumn("length", F.lit(length).cast("long"))
        for length, passages in levels
    )
    return (
        reduce(DataFrame.unionByName, level_dfs)
        .where(F.col("text").isNotNull())
        .drop("version")
    )


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    initial_length: int = 4,
    block_bytes: tuple[int, int] = BLOCK_BYTES_RANGE,
) -> DataFrame:
    """Remove every span of ``window`` words that also occurs in a document with a smaller id.

    Window lengths double from ``initial_length``; the last step overlaps its halves to reach
    exactly ``window``. Windows are matched against the original input, and repetition within a
    single document does not trigger removal. ``block_bytes`` gives the minimum and maximum text
    size per block; it does not affect the result.

    Returns one row per input row: doc_id, ``text`` (the remaining text with its original spacing),
    ``n_words``, ``n_removed`` and ``removed`` (the removed word spans). A null text stays null and
    has no words. Rows with the same id are not deduplicated against each other, rows with a null id
    are excluded from matching and left intact, and other columns are ignored.
    """
    texts = _select_versioned_texts(docs)
    lengths = [
        *takewhile(lambda length: length < window, _doubling_lengths(initial_length)),
        window,
    ]
    passages = dict(_iter_passages_by_length(texts, lengths, window, block_bytes)).get(
        window
    ) or _empty_passages_df(docs)
    duplicate_spans = (
        passages.where(F.col("text").isNull())
        .groupBy("doc_id", "version")
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("runs"))
    )

    def trim_overlap(span, i):
        start = F.greatest(span.start, F.get("runs", i - 1).end)
        return F.struct(start.alias("start"), span.end.alias("end"))

    remove_spans_udf = F.arrow_udf(_remove_spans, from_arrow_type(REMAINING_TEXT_TYPE))
    n_removed = F.aggregate(
        "removed", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return (
        texts.join(duplicate_spans, ["doc_id", "version"], "left")
        .withColumn("removed", F.coalesce(F.transform("runs", trim_overlap), F.array()))
        .withColumn("rest", remove_spans_udf("text", "removed"))
        .select(
            "doc_id",
            "rest.text",
            "rest.n_words",
            n_removed.alias("n_removed"),
            "removed",
        )
    )


def _remove_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
    spans_iter = iter(removed.to_pylist())
    results = []
    for chunk in iter_slices(texts):
        words = TokenizedTexts(chunk)
        rows = zip(
            chunk.cast(pa.binary()).to_pylist(), words.bounds, words.counts.tolist()
        )
        for text, offset, n_words in rows:
            if spans := next(spans_iter):
                starts = [0, *(span["end"] for span in spans)]
                ends = [*(span["start"] for span in spans), n_words]
                segments = (
                    words.passage(offset + a, offset + b)
                    for a, b in zip(starts, ends)
                    if a < b
                )
                text = b" ".join(segments)
            results.append((text, n_words))
    return pa.array(results, REMAINING_TEXT_TYPE)
