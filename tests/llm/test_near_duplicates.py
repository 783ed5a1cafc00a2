import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from earshot.llm import near_duplicates
from earshot.llm.arrays import GOLDEN_GAMMA, mix64
from earshot.llm.components import connected_components
from earshot.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from earshot.llm.probminhash import ShingleBags
from earshot.session import create_local_dataframe
from tests.comparing import collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)

REPEATED_PHRASE = generate_text(6, 1) + " "
WEIGHTED_TEXTS = [
    REPEATED_PHRASE * n + generate_text(length, 2)
    for n in (0, 1, 3, 9)
    for length in (3, 20, 40)
]


def get_duplicate_classes(spark, texts, **config_overrides) -> dict:
    return dict(
        collect_sorted_tuples(
            cluster_near_duplicates(
                documents(spark, texts), SimilarityConfig(**config_overrides)
            )
        )
    )


def test_similarity_matches_brute_force_and_respects_upper_bound():
    bags = ShingleBags(pa.array(WEIGHTED_TEXTS), 5)
    bounds = bags.similarity_bounds()
    for i, x in enumerate(map(brute_force.shingles, WEIGHTED_TEXTS)):
        for j, y in enumerate(map(brute_force.shingles, WEIGHTED_TEXTS[:i])):
            expected = brute_force.probability_jaccard(x, y)
            assert bags.similarity(i, j) == pytest.approx(expected)
            assert bounds[i, j] >= expected - 1e-12


def test_signature_match_rate_approximates_probability_jaccard():
    bags = ShingleBags(pa.array(WEIGHTED_TEXTS), 5)
    signatures = bags.signatures(8192)
    for i in range(len(bags)):
        for j in range(i):
            match_rate = np.mean(signatures[i] == signatures[j])
            assert match_rate == pytest.approx(bags.similarity(i, j), abs=0.025)


def test_early_stopping_does_not_change_signature():
    bags = ShingleBags(pa.array([WEIGHTED_TEXTS[-1]]), 5)
    n_registers = 16
    bits = mix64(
        bags.shingles + np.arange(1, 501, dtype=np.uint64)[:, None] * GOLDEN_GAMMA
    )
    arrival_times = np.cumsum(
        -np.log(((bits >> 32) + 0.5) / 2**32) / bags.weights, axis=0
    )
    register_indices = (bits & 0xFFFFFFFF) * n_registers >> 32
    min_indices = [
        np.where(register_indices == i, arrival_times, np.inf).min(axis=0).argmin()
        for i in range(n_registers)
    ]
    assert (
        bags.signatures(n_registers)[0].tolist() == bags.shingles[min_indices].tolist()
    )


def test_signature_is_independent_of_other_texts_in_batch():
    batch_signatures = ShingleBags(pa.array(WEIGHTED_TEXTS), 5).signatures(64)
    individual_signatures = [
        ShingleBags(pa.array([text]), 5).signatures(64)[0] for text in WEIGHTED_TEXTS
    ]
    assert np.array_equal(batch_signatures, individual_signatures)


def test_similarity_threshold_is_inclusive(spark):
    # 44 words yield 40 shingles: 40/50 equals the threshold and 40/51 is below it.
    texts = [
        generate_text(44, 1),
        generate_text(54, 1),
        generate_text(44, 2),
        generate_text(55, 2),
    ]
    assert get_duplicate_classes(spark, texts) == {0: 0, 1: 0, 2: 2, 3: 3}


@pytest.mark.parametrize("tile_shingles", [1 << 18, 4000])
def test_clusters_match_brute_force_regardless_of_tile_size(spark, tile_shingles):
    rng = random.Random(0)
    chained_texts = [
        " ".join(generate_text(200, 3).split()[start : start + 100])
        for start in range(0, 100, 8)
    ]
    edited_texts = [
        replace_words(
            generate_text(100, 4),
            *rng.sample(range(100), rng.randint(1, 3)),
            mark=f"m{n % 7}",
        )
        for n in range(70)
    ]
    shared_prefix_texts = [
        f"{generate_text(60, 5)} {generate_text(3 + n, 100 + n)}" for n in range(40)
    ]
    texts = (
        chained_texts
        + edited_texts
        + shared_prefix_texts
        + WEIGHTED_TEXTS
        + [generate_text(80, 1000 + n) for n in range(20)]
    )
    rng.shuffle(texts)
    expected = brute_force.near_duplicate_classes(dict(enumerate(texts)))
    assert 40 < len(set(expected.values())) < len(texts) - 30
    assert get_duplicate_classes(spark, texts, tile_shingles=tile_shingles) == expected


def test_candidates_just_below_threshold_are_not_compared_across_tiles(
    spark, monkeypatch
):
    original_links = near_duplicates._links
    row_counts = []

    def spy_on_links(tiled_df, *args):
        row_counts.append(tiled_df.count())
        return original_links(tiled_df, *args)

    monkeypatch.setattr(near_duplicates, "_links", spy_on_links)
    # Each text has three unique words, so pairs share 81 of 96 shingles (similarity 0.73).
    texts = [
        replace_words(generate_text(100, 1), 20, 40, 60, mark=f"m{n}-")
        for n in range(100)
    ]
    assert get_duplicate_classes(spark, texts, tile_shingles=4000) == {
        n: n for n in range(100)
    }
    assert row_counts[0] > 0 == row_counts[1]


def test_handles_edge_case_texts(spark):
    texts = dict(enumerate(EDGE_CASE_TEXTS * 2 + ["ONE", "one two", "two one"], -3))
    clusters = get_duplicate_classes(spark, texts)
    assert clusters == brute_force.near_duplicate_classes(texts)
    assert all(
        clusters[doc_id] == doc_id for doc_id, text in texts.items() if text is None
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    base_text = generate_text(200, 1)
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                replace_words(base_text, 7),
                base_text,
                generate_text(200, 2),
                base_text,
                None,
            ],
        )
    )
    deduplicated_df = drop_near_duplicates(docs.unionByName(docs))
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "class_id") == [
        (0, "extra"),
        (2, "extra"),
        (4, "extra"),
    ]


@pytest.mark.parametrize("texts", [["b", None, "a"], ["a", "b", None]])
def test_duplicate_ids_are_resolved_independently_of_row_order(spark, texts):
    docs = documents(spark, texts).withColumn("doc_id", F.lit(7)).coalesce(1)
    assert collect_sorted_tuples(drop_near_duplicates(docs), "doc_id", "text") == [
        (7, "a")
    ]


def test_handles_empty_input(spark):
    assert get_duplicate_classes(spark, []) == {}


def test_connected_components_on_chain_and_star_graphs(spark):
    rng = random.Random(1)
    nodes = rng.sample(range(-500, 500), 160)
    edges = [
        *zip(nodes[:59], nodes[1:60]),
        *((nodes[60], node) for node in nodes[61:120]),
    ]
    edges += [tuple(rng.sample(nodes[120:], 2)) for _ in range(25)]
    edges_df = create_local_dataframe(
        spark, [(max(edge), min(edge)) for edge in edges], "node long, root long"
    )
    expected = brute_force.find_connected_components(nodes, edges).items()
    assert collect_sorted_tuples(connected_components(edges_df)) == sorted(
        (a, b) for a, b in expected if a != b
    )
