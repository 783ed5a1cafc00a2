import math
import random

import pytest
from pyspark.sql import functions as F

from earshot.llm import jobs
from earshot.llm.quality import (
    binomial_cdf,
    calibrate_cutoffs,
    apply_quality_rules,
    compute_text_signals,
)
from earshot.session import create_local_dataframe
from tests.comparing import collect_by_key, collect_dicts, collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)

SIGNALS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def labels(spark, quality_by_id: dict):
    return table(
        spark, "labels", [{"doc_id": i, "quality": q} for i, q in quality_by_id.items()]
    )


def generate_text_with_symbols(n_symbols: int, seed: int) -> str:
    return generate_text(100, seed) + "#" * n_symbols


def test_signals_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "b ", "\n", "\r\n", " \n", "#é ", "\t"]
    texts = EDGE_CASE_TEXTS + ["".join(rng.choices(fragments, k=n)) for n in range(150)]
    expected = [
        (doc_id, *brute_force.compute_base_signals(text))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_tuples(
            compute_text_signals(documents(spark, texts)), "doc_id", *SIGNALS
        )
        == expected
    )


def test_base_rules_at_threshold_boundaries(spark):
    repeated_text = f"{generate_text(5, 1)} x {generate_text(5, 1)} "
    texts = [
        generate_text(9, 1),
        generate_text(10, 1),
        repeated_text + generate_text(38, 2),
        repeated_text + generate_text(39, 2),
    ]
    actual = collect_sorted_tuples(
        compute_text_signals(documents(spark, texts)), "doc_id", "base_failed"
    )
    assert actual == list(enumerate([True, False, True, False]))


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 1), (0, 90), (3, 90), (40, 1000), (1400, 30_000)]
    df = create_local_dataframe(spark, cases, "k long, n long")
    for k, n, tail in collect_sorted_tuples(
        df.withColumn("tail", binomial_cdf(F.col("k"), F.col("n"), 0.05))
    ):
        numerator = sum(math.comb(n, i) * 19 ** (k - i) for i in range(k + 1)) * 19 ** (
            n - k
        )
        assert tail == pytest.approx(numerator / 20**n, rel=1e-8)


@pytest.mark.parametrize("strata, needed", [(1, 59), (2, 72)])
def test_more_strata_require_more_labels_per_stratum(spark, strata, needed):
    # With no false rejections, the p-value is 0.95 ** n. The Bonferroni threshold is 0.05 / strata.
    def count_calibrated_strata(n: int) -> int:
        texts = [generate_text(30, seed) for seed in range(n * strata)]
        signals_df = compute_text_signals(
            documents(spark, texts, lang=lambda i: ["en", None][i % strata])
        )
        return calibrate_cutoffs(
            signals_df, labels(spark, dict.fromkeys(range(len(texts)), 1))
        ).count()

    assert (count_calibrated_strata(needed - 1), count_calibrated_strata(needed)) == (
        0,
        strata,
    )


def test_per_stratum_cutoffs_limit_false_rejections_on_unseen_documents(spark):
    # Good code has more symbols than bad prose, and the good and bad ranges overlap in both strata.
    rng = random.Random(1)
    symbol_ranges = {("prose", 1): (0, 12), ("prose", 0): (8, 20)}
    symbol_ranges |= {("code", 1): (0, 30), ("code", 0): (22, 60)}
    groups = [rng.choice(list(symbol_ranges)) for _ in range(4000)]
    texts = [
        generate_text_with_symbols(rng.randint(*symbol_ranges[group]), seed)
        for seed, group in enumerate(groups)
    ]
    docs = documents(spark, texts, lang=lambda i: groups[i][0])
    holdout_df = labels(spark, {i: groups[i][1] for i in range(2000)})
    verdicts = collect_by_key(apply_quality_rules(docs, holdout_df), "doc_id")
    for group in symbol_ranges:
        rejected = [
            not verdicts[i]["kept"] for i in range(2000, 4000) if groups[i] == group
        ]
        rejection_rate = sum(rejected) / len(rejected)
        assert rejection_rate <= 0.05 if group[1] else rejection_rate > 0.5
    assert {rule for row in verdicts.values() for rule in row["failed_rules"]} == {
        "symbols"
    }


def test_values_at_cutoff_pass_and_uncalibrated_strata_skip_cutoffs(spark):
    texts = [
        *(generate_text_with_symbols(n, 1) for n in (40, 41, 90)),
        *(generate_text(30, n) for n in range(100)),
        None,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, lang=lambda i: "rare" if i == 2 else None)
    )
    holdout_df = with_conflicting_columns(
        labels(spark, dict.fromkeys(range(3, 103), 1) | {0: None, 999: 0})
    )
    verdicts_df = apply_quality_rules(
        docs.unionByName(docs), holdout_df.unionByName(holdout_df)
    )
    assert collect_sorted_tuples(verdicts_df.where(~F.col("kept")), "doc_id") == [
        (1,),
        (1,),
        (103,),
        (103,),
    ]
    assert collect_sorted_tuples(verdicts_df.groupBy("stratum", "step").count()) == [
        (None, 0, 206),
        ("rare", None, 2),
    ]


def test_handles_empty_documents_or_labels(spark):
    assert (
        collect_dicts(apply_quality_rules(documents(spark, []), labels(spark, {1: 1})))
        == []
    )
    verdicts_df = apply_quality_rules(
        documents(spark, [generate_text_with_symbols(90, 1), ""]), labels(spark, {})
    )
    assert collect_sorted_tuples(verdicts_df, "doc_id", "kept") == [
        (0, True),
        (1, False),
    ]


def test_plan_has_no_python_udfs_or_text_shuffle(spark, small, capsys):
    compute_text_signals(spark.read.parquet(f"{small}/documents.parquet")).explain()
    assert "Exchange" not in (plan := capsys.readouterr().out)
    jobs.quality_verdicts(spark, small).explain()
    plan += capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
