"""Tests for PII detection and masking. All names, numbers, addresses and keys are synthetic."""

import hashlib
import random
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.llm import jobs
from earshot.llm.corpus import read_corpus
from earshot.llm.identifiers import find_high_confidence_spans
from earshot.llm.labelers import GIVEN_NAMES, SURNAMES
from earshot.llm.personal_data import (
    find_personal_data,
    fit_span_model,
    mask_personal_data,
)
from earshot.llm.weak_supervision import fit_label_model
from tests.comparing import collect_by_key, collect_dicts, collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"a@.-+ (0192é",
    "255.",
    "256",
    "1.",
    "b.cd",
    "4111 1111 1111 1111",
    "+1 (437) 555",
]


def generate_pii_cases(rng: random.Random) -> list[tuple[str, str, str | None]]:
    """Return (context, value, PII type) tuples, with a type of None for non-PII values."""

    def random_digits(n: int) -> str:
        return "".join(rng.sample("123456789", n))

    def random_hex() -> str:
        return f"{rng.getrandbits(160):040x}"

    name = f"{rng.choice(sorted(GIVEN_NAMES))} {rng.choice(sorted(SURNAMES))}".title()
    return [
        ("token = ", random_hex(), "secret"),
        ("password: ", f"hunter{random_digits(3)}!", "password"),
        ("call ", f"({random_digits(3)}) 555-{random_digits(4)}", "phone"),
        (
            "ssn ",
            f"1{random_digits(2)}-{random_digits(2)}-{random_digits(4)}",
            "national_id",
        ),
        ("iban ", "DE89 3704 0044 0532 0130 00", "bank_account"),
        ("write to ", "sam [at] example [dot] org", "email"),
        ("from ", f"2001:db8::{random_digits(4)}", "ip"),
        ("she met ", name, "person"),
        ("he lives at ", f"{random_digits(2)} Maple Street", "address"),
        ("commit ", random_hex(), None),
        ("order ", f"{random_digits(3)} {random_digits(3)} {random_digits(4)}", None),
        ("the ", "General Public License", None),
        ("in ", generate_text(2, rng.random()).title(), None),
        ("at ", "12:30:45", None),
        ("number ", "1234567812345678", None),
    ]


def generate_corpus(seed: int, size: int) -> list[tuple[str, list]]:
    rng, cases = random.Random(seed), []
    for n in range(size):
        context, value, pii_type = generate_pii_cases(rng)[n % 15]
        prefix = f"{generate_text(12, rng.random())} {context}"
        spans = [(pii_type, len(prefix), len(prefix + value))] if pii_type else []
        cases.append((f"{prefix}{value} {generate_text(12, rng.random())}", spans))
    return cases


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(
        documents(spark, [text for text, _ in generate_corpus(0, 600)])
    )


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=24).map("".join))
def test_high_confidence_spans_match_brute_force(text):
    assert sorted(find_high_confidence_spans(text)) == sorted(
        brute_force.certain_spans(text)
    )


def test_label_model_estimates_labeler_accuracy_and_outperforms_majority_vote():
    rng = np.random.default_rng(0)
    true_labels = rng.random(20_000) < 0.4
    accuracy = np.array([0.95, 0.9, 0.6, 0.6, 0.55])
    is_correct = rng.random((len(true_labels), 5)) < accuracy
    votes = np.where(is_correct == true_labels[:, None], 1, -1) * (
        rng.random(is_correct.shape) < 0.8
    )
    label_model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    p_negative, _, p_positive = label_model.reliability[:, 1].T
    assert p_positive / (p_positive + p_negative) == pytest.approx(accuracy, abs=0.06)
    majority_accuracy = np.mean((votes.sum(axis=1) > 0) == true_labels)
    assert (
        np.mean((label_model.posterior(votes) > 0.5) == true_labels)
        > majority_accuracy + 0.05
    )


def test_candidates_without_positive_votes_are_labeled_negative():
    votes = np.array([[0, 0, 0], [0, -1, 0], [0, -1, -1]])
    label_model = fit_label_model(votes, np.array([9000, 100, 60]))
    assert (
        label_model.posterior(votes).max() < 0.1 and not label_model.labels(votes).any()
    )


def test_detects_unseen_pii_and_ignores_hard_negatives(model):
    cases = generate_corpus(1, 300)
    misclassified = [
        text
        for text, spans in cases
        if [span[:3] for span in model.find(text)] != spans
    ]
    assert len(misclassified) <= 0.02 * len(cases), misclassified[:10]


def test_spans_use_code_point_offsets_and_break_ties_by_type(model):
    spans = [
        span[:3] for span in model.find("🎧 1.2.3.4@example.org +1 (437) 555-0689")
    ]
    assert spans == [("email", 2, 21), ("ip", 2, 9), ("phone", 22, 39)]


@pytest.mark.parametrize(
    "unit", ["1", "1.", "1 ", "a", "@a.b ", "a@", "+1", "Ab ", "a:", "a(at)"]
)
def test_masks_adversarial_input_in_linear_time(model, unit):
    start_time = time.process_time()
    model.mask(unit * 100_000 + " 7")
    assert time.process_time() - start_time < 10


def test_masking_preserves_rows_and_columns(spark, model):
    texts = ["mail 1.2.3.4@example.org or call (212) 555-0147.", *EDGE_CASE_TEXTS]
    docs = with_conflicting_columns(documents(spark, texts))
    masked_df = mask_personal_data(docs.unionByName(docs), model)
    expected = list(enumerate(["mail [EMAIL] or call [PHONE].", *EDGE_CASE_TEXTS]))
    assert masked_df.columns == docs.columns
    assert collect_sorted_tuples(masked_df, "doc_id", "text") == [
        row for row in expected for _ in range(2)
    ]


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_corpus_without_candidates_has_no_spans(spark, texts):
    rows = collect_dicts(
        find_personal_data(with_conflicting_columns(documents(spark, texts)))
    )
    assert [row["spans"] for row in rows] == [[]] * len(texts)


def test_job_detects_pii_in_sample_corpus(spark, medium):
    rows_by_id = collect_by_key(jobs.personal_data_spans(spark, medium), "doc_id")
    for doc_id, text in collect_sorted_tuples(
        read_corpus(spark, medium, "documents"), "doc_id", "text"
    ):
        base_spans = ["%s:%d:%d" % span for span in brute_force.certain_spans(text)]
        row = rows_by_id[doc_id]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert row["n_email"] + row["n_ip"] + row["n_card"] + row["n_phone"] == len(
            base_spans
        )
        assert set(base_spans) <= set(row["spans"].split(","))
        assert "secret" in row["spans"] or 'token = "' not in text
        assert any(map(str.isdigit, text)) or not row["spans"]
        assert "person" not in row["spans"]
