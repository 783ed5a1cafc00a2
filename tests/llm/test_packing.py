import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from earshot.llm.packing import (
    SEQUENCE_COSTS,
    assemble_sequences,
    best_fit_decreasing,
    find_cheapest_packing,
    pack_sequences,
    pack_texts,
)
from tests.comparing import collect_dicts, collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

COSTS = {8: 9.0, 16: 16.0, 32: 40.0}


def naive_best_fit(sizes: list[int]) -> list[int]:
    """Return each bin's remaining capacity after a best-fit scan of all bins and items."""
    remaining = []

    def cost_per_token(capacity: int, index: int) -> float:
        candidate_tokens = sum(
            size for size in sizes[index + 1 :] if sizes[index] + size <= capacity
        )
        return COSTS[capacity] / min(capacity, sizes[index] + candidate_tokens)

    for index, size in enumerate(sizes):
        if max(remaining, default=0) < size:
            remaining.append(
                min(
                    (cost_per_token(capacity, index), capacity)
                    for capacity in COSTS
                    if capacity >= size
                )[1]
            )
        remaining[
            remaining.index(min(space for space in remaining if space >= size))
        ] -= size
    return remaining


def assert_valid_packing(pieces: list[dict], sizes: dict) -> float:
    """Assert that documents and sequences have no gaps or overlaps, and return the fill ratio."""
    doc_tokens, sequence_tokens = Counter(), Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        assert piece["start"] == doc_tokens[piece["doc_id"], piece["copy"]]
        doc_tokens[piece["doc_id"], piece["copy"]] += piece["n_tokens"]
    assert dict(doc_tokens) == sizes

    non_empty_pieces = [piece for piece in pieces if piece["n_tokens"]]
    for piece in sorted(non_empty_pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_tokens[piece["sequence_id"]]
        sequence_tokens[piece["sequence_id"]] += piece["n_tokens"]
    capacities = {
        (piece["sequence_id"], piece["capacity"]) for piece in non_empty_pieces
    }
    assert capacities == {
        (n, min(c for c in SEQUENCE_COSTS if c >= sequence_tokens[n]))
        for n in sequence_tokens
    }
    return sequence_tokens.total() / sum(capacity for _, capacity in capacities)


def test_best_fit_selects_tightest_bin_and_shrinks_capacities():
    packing = best_fit_decreasing([20, 13, 12, 5, 3, 2], COSTS)
    assert packing == ([0, 1, 0, 2, 2, 1], [0, 0, 20, 0, 5, 13], [32, 16, 8])
    assert best_fit_decreasing([6, 6, 6], {8: 10.0, 12: 11.0, 17: 12.0}) == (
        [0, 0, 1],
        [0, 6, 0],
        [12, 8],
    )


@given(st.lists(st.integers(1, 32), max_size=40).map(lambda sizes: sorted(sizes)[::-1]))
def test_bin_count_matches_naive_best_fit(sizes):
    bins, offsets, capacities = best_fit_decreasing(sizes, COSTS)
    assert len(capacities) == len(naive_best_fit(sizes))
    assert all(
        offset + size <= capacities[bin_id]
        for bin_id, offset, size in zip(bins, offsets, sizes)
    )


def test_sequence_capacity_depends_on_document_sizes():
    assert set(find_cheapest_packing([1000] * 100, SEQUENCE_COSTS).capacities) == {2048}
    assert set(find_cheapest_packing([800] * 100, SEQUENCE_COSTS).capacities) == {4096}


def test_packs_every_token_once_with_low_padding(spark):
    rng = random.Random(0)
    sizes = [
        700 if n % 3 == 0 else int(rng.lognormvariate(5.7, 1.2)) for n in range(3000)
    ]
    docs = documents(spark, [None] * len(sizes), n_chars=sizes.__getitem__)
    packed_df, repacked_df = (
        pack_sequences(df, size=F.col("n_chars"), group_pieces=500)
        for df in (docs, docs.repartition(5))
    )
    assert (
        assert_valid_packing(
            collect_dicts(packed_df), {(n, 0): size for n, size in enumerate(sizes)}
        )
        > 0.99
    )
    assert packed_df.count() == sum(max(-(-size // 4096), 1) for size in sizes)
    assert collect_sorted_tuples(packed_df) == collect_sorted_tuples(repacked_df)


def test_handles_edge_case_texts_duplicates_null_ids_and_conflicting_columns(spark):
    texts = dict(enumerate(EDGE_CASE_TEXTS)) | {None: "a b"}
    docs = with_conflicting_columns(documents(spark, texts))
    pieces = collect_dicts(pack_sequences(docs.unionByName(docs)))
    assert_valid_packing(
        pieces,
        {(n, c): len(brute_force.words(texts[n])) for n in texts for c in (0, 1)},
    )
    assert all(
        (piece["sequence_id"] is None) == (piece["n_tokens"] == 0) for piece in pieces
    )


def test_piece_texts_reconstruct_original_documents(spark, no_broadcasts):
    whitespace_texts = ["\n a\tb \r\n" * 4100, " " * 1_000_000, "w " * 4096]
    texts = dict(enumerate(EDGE_CASE_TEXTS + whitespace_texts)) | {None: "a b"}
    docs = with_conflicting_columns(documents(spark, texts))
    pieces = collect_dicts(pack_texts(docs.unionByName(docs)))
    assert_valid_packing(
        pieces,
        {(n, c): len(brute_force.words(texts[n])) for n in texts for c in (0, 1)},
    )
    assert all(
        len(brute_force.words(piece["text"])) == piece["n_tokens"] for piece in pieces
    )

    rebuilt = defaultdict(str)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        if piece["text"] is not None:
            rebuilt[piece["doc_id"], piece["copy"]] += piece["text"]
    assert rebuilt == {
        (n, c): t for n, t in texts.items() if brute_force.words(t) for c in (0, 1)
    }


def test_sequences_preserve_all_words_when_texts_share_an_id(spark):
    texts = [generate_text(5 + n % 40, n) for n in range(80)] + [None]
    docs = documents(spark, texts).withColumn("doc_id", F.col("doc_id") % 2)
    word_counts = Counter()
    for sequence in collect_dicts(
        assemble_sequences(pack_texts(docs, COSTS, group_pieces=30))
    ):
        words = []
        for piece in sequence["pieces"]:
            assert piece["offset"] == len(words)
            words += brute_force.words(piece["text"])
        assert 0 < len(words) == sequence["n_tokens"] <= sequence["capacity"]
        word_counts.update(words)
    assert word_counts == Counter(
        word for text in texts for word in brute_force.words(text)
    )


@pytest.mark.parametrize("texts", [[], [None]])
def test_empty_or_null_input_produces_no_sequences(spark, texts):
    packed_df = pack_sequences(documents(spark, texts))
    assert collect_sorted_tuples(packed_df) == [(0, 0, 0, 0, None, None, None)] * len(
        texts
    )
    assert (
        collect_sorted_tuples(assemble_sequences(pack_texts(documents(spark, texts))))
        == []
    )
