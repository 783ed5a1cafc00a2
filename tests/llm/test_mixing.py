import random
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from earshot.llm import jobs
from earshot.llm.apportionment import allocate_capped_shares, sainte_lague
from earshot.llm.mixing import MixConfig, mix_sources, resample_documents
from tests.comparing import collect_dicts, collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, documents, with_conflicting_columns

RECIPE = MixConfig({"hot": 1, "mid": 2, "rare": 9, None: 1}, shard_tokens=20_000)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", "mid", "rare", None, "unwanted"], [60, 20, 3, 12, 5], k=900
    )
    texts = ["w " * rng.randint(0, 400) for _ in sources]
    return documents(spark, texts, source=sources.__getitem__)


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(docs, RECIPE)


@given(st.lists(st.integers(0, 40), max_size=7), st.integers(0, 120))
def test_sainte_lague_matches_brute_force(votes, seats):
    allocation = sainte_lague(np.array(votes, float), seats)
    assert allocation.tolist() == brute_force.allocate_sainte_lague(votes, seats)


def test_excess_is_redistributed_until_no_cap_is_exceeded():
    shares = allocate_capped_shares(
        100, np.array([5.0, 2, 1, 1, 0]), np.array([30, 30, 99, 99, 99])
    )
    assert shares.tolist() == [30, 30, 20, 20, 0]


def test_source_totals_are_within_one_block_of_targets(mix):
    rows = collect_dicts(mix.documents)
    sampled_tokens = Counter()
    for row in rows:
        sampled_tokens[row["source"]] += row["taken"]
        epochs = row["target"] / row["source_size"]
        assert (
            int(epochs - 0.01) * row["size"]
            <= row["taken"]
            <= min(int(epochs) + 1, 3) * row["size"]
        )
    targets = {row["source"]: row["target"] for row in rows}
    assert sampled_tokens == pytest.approx(targets, abs=mix.block_tokens)
    assert sum(targets.values()) == pytest.approx(sum(row["size"] for row in rows))
    assert len(rows) == 900 and sampled_tokens["unwanted"] == 0


def test_shards_meet_quotas_without_exceeding_repetition_limit(mix):
    quotas = {
        (shard, source): blocks
        for shard, source, blocks in collect_sorted_tuples(mix.quotas)
    }
    sampled_tokens = Counter()
    usage_counts = Counter()
    for shard, source, doc_id, start, end in collect_sorted_tuples(mix.excerpts):
        sampled_tokens[shard, source] += end - start
        usage_counts.update((doc_id, position) for position in range(start, end))
    assert {
        key: -(-n_tokens // mix.block_tokens)
        for key, n_tokens in sampled_tokens.items()
    } == quotas
    assert max(usage_counts.values()) == 3

    full_shards = range(max(shard for shard, _ in quotas))
    blocks_by_source = defaultdict(list)
    for (shard, source), blocks in quotas.items():
        blocks_by_source[source] += [blocks] * (shard in full_shards)
    assert set(map(sum, zip(*blocks_by_source.values()))) == {
        RECIPE.shard_tokens // mix.block_tokens
    }
    assert len(full_shards) > 5 and all(
        max(counts) - min(counts) <= 2 for counts in blocks_by_source.values()
    )


def test_sampling_depends_on_seed_but_not_partitioning(docs, mix):
    assert collect_sorted_tuples(
        mix_sources(docs.repartition(7), RECIPE).documents
    ) == collect_sorted_tuples(mix.documents)
    assert collect_sorted_tuples(
        mix_sources(docs, replace(RECIPE, seed=1)).documents
    ) != collect_sorted_tuples(mix.documents)


def test_weights_cycle_over_sources_in_code_point_order_with_nulls_last(spark):
    names = ["", "Z", "a", "\uffff", "🎧", None]
    source = {"documents": documents(spark, ["w " * 80] * 6, source=names.__getitem__)}
    expected = [
        (n, float(n_tokens), n_tokens) for n, n_tokens in enumerate([150, 60, 30] * 2)
    ]
    assert (
        collect_sorted_tuples(
            jobs.source_mix(spark, source), "doc_id", "target", "taken"
        )
        == expected
    )


def test_resampling_handles_edge_case_texts_duplicates_and_conflicting_columns(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS))
    resampled_df = resample_documents(
        docs.unionByName(docs), MixConfig([1], budget=2.0)
    )
    non_blank_rows = [
        (n, text) for n, text in enumerate(EDGE_CASE_TEXTS) if brute_force.words(text)
    ]
    assert resampled_df.columns == docs.columns and collect_sorted_tuples(
        resampled_df, "doc_id", "text"
    ) == sorted(non_blank_rows * 4)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_corpus_without_tokens(spark, texts):
    result_df = mix_sources(documents(spark, texts), RECIPE).documents
    assert collect_sorted_tuples(
        result_df, "size", "source_size", "target", "taken"
    ) == [(0, 0, 0.0, 0)] * len(texts)


def test_raises_when_max_sources_is_exceeded(docs):
    with pytest.raises(ValueError, match="more than 4 sources"):
        mix_sources(docs, replace(RECIPE, max_sources=4))
