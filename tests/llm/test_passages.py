import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from earshot.llm import jobs
from earshot.llm.corpus import read_corpus
from earshot.llm.passages import remove_repeated_passages, find_shared_passages
from earshot.llm.words import TokenizedTexts
from tests.comparing import collect_by_key, collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def assert_matches_brute_force(spark, texts: dict, window: int = 13, **kwargs):
    result = collect_by_key(
        remove_repeated_passages(documents(spark, texts), window, **kwargs), "doc_id"
    )
    for doc_id, expected_words in brute_force.without_repeats(texts, window).items():
        n_words = len(brute_force.words(texts[doc_id]))
        row = result[doc_id]
        assert brute_force.words(row["text"]) == expected_words
        assert (row["n_words"], row["n_removed"]) == (
            n_words,
            n_words - len(expected_words),
        )


@given(st.lists(st.none() | st.text("aé \t\n\x00\xa0", max_size=40), max_size=6))
def test_tokens_match_brute_force_and_share_hashes_only_when_equal(texts):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()))
    words = [tokenized.passage(i, i + 1).decode() for i in range(len(tokenized.starts))]
    assert words == [word for text in texts for word in brute_force.words(text)]
    assert tokenized.counts.tolist() == [len(brute_force.words(text)) for text in texts]
    assert (
        len(set(zip(words, tokenized.hashes)))
        == len(set(words))
        == len(set(tokenized.hashes))
    )


def test_removes_only_shared_passages_of_at_least_thirteen_words(spark):
    passage = generate_text(13, 1)
    texts = {
        5: f"a\n{passage}",
        7: f"b\n\nc {passage} d\te",
        9: generate_text(12, 1),
        2: generate_text(14, 2) * 2,
    }
    result = collect_by_key(remove_repeated_passages(documents(spark, texts)), "doc_id")
    assert {doc_id: row["text"] for doc_id, row in result.items()} == texts | {
        7: "b\n\nc d\te"
    }
    assert result[7]["removed"] == [{"start": 2, "end": 15}]


@pytest.mark.parametrize(
    "window, block_bytes", [(13, 1 << 20), (13, 300), (8, 500), (3, 500)]
)
def test_dense_overlaps_match_brute_force(spark, window, block_bytes):
    rng = random.Random(window)
    ids = rng.sample(range(-100, 10**12), 60)
    texts = {
        doc_id: " ".join(rng.choices("ab", k=rng.randint(0, 90))) for doc_id in ids
    }
    assert_matches_brute_force(
        spark, texts, window, block_bytes=(block_bytes, block_bytes)
    )


def test_handles_edge_case_texts_and_skewed_passages(spark):
    skewed_texts = [
        generate_text(20, n) + f" {generate_text(55, -1)}" * (n % 3 == 0)
        for n in range(2, 92)
    ]
    texts = dict(enumerate(EDGE_CASE_TEXTS * 2 + skewed_texts))
    assert_matches_brute_force(spark, texts, block_bytes=(1, 20_000))


def test_does_not_deduplicate_between_rows_with_same_id(spark):
    docs = with_conflicting_columns(
        documents(spark, [generate_text(20, 1), generate_text(20, 1), None])
    )
    extra_docs = with_conflicting_columns(
        documents(spark, {1: generate_text(30, 2), None: generate_text(20, 1)})
    )
    result = remove_repeated_passages(docs.unionByName(docs).unionByName(extra_docs))
    expected = [
        (None, 20, 0),
        *[(0, 20, 0)] * 2,
        *[(1, 20, 20)] * 2,
        (1, 30, 0),
        *[(2, 0, 0)] * 2,
    ]
    assert collect_sorted_tuples(result, "doc_id", "n_words", "n_removed") == expected


@pytest.mark.parametrize(
    "texts", [[], [None, ""], [generate_text(50, 1), generate_text(50, 2)]]
)
def test_handles_input_without_duplicate_passages(spark, texts):
    assert_matches_brute_force(spark, dict(enumerate(texts)))


def test_window_doubles_until_no_shared_passages_remain(spark):
    long_passage = generate_text(40, 1)
    short_passage = generate_text(10, 2)
    docs = documents(
        spark,
        [
            f"{long_passage} x {short_passage}",
            f"y {long_passage}",
            short_passage,
            generate_text(70, 3),
        ],
    )
    actual = collect_sorted_tuples(
        find_shared_passages(docs, 8), "length", "doc_id", "start", "end"
    )
    long_matches = [
        (length, *span) for length in (8, 16, 32) for span in [(0, 0, 40), (1, 1, 41)]
    ]
    assert actual == sorted([*long_matches, (8, 0, 41, 51), (8, 2, 0, 10)])


def test_job_matches_brute_force_on_sample_corpus(spark, small):
    texts = dict(
        collect_sorted_tuples(read_corpus(spark, small, "documents"), "doc_id", "text")
    )
    deduplicated = brute_force.without_repeats(texts, 13).items()
    digests = [
        (doc_id, hashlib.sha256(" ".join(words).encode()).hexdigest())
        for doc_id, words in deduplicated
    ]
    assert (
        collect_sorted_tuples(
            jobs.deduplicated_passages(spark, small), "doc_id", "kept_sha256"
        )
        == digests
    )
