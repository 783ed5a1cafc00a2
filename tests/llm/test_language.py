import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from earshot.llm import jobs
from earshot.llm.corpus import read_corpus
from earshot.llm.language import TrainingConfig, fit_language_model, identify_languages
from tests.comparing import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)

LANGUAGES = list(SYLLABLES)


def create_labelled_documents(spark, size: int = 600, label=lambda n: LANGUAGES[n % 3]):
    return documents(
        spark, [generate_text(30, n, LANGUAGES[n % 3]) for n in range(size)], lang=label
    )


def predict(model, texts: list) -> list[tuple]:
    return [
        tuple(row.values())
        for row in model.predict(pa.array(texts, pa.utf8())).to_pylist()
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        with_conflicting_columns(create_labelled_documents(spark))
    )


def test_held_out_documents_have_high_accuracy_and_low_rejection_rate(spark, medium):
    docs = read_corpus(spark, medium, "documents")
    held_out_df = (
        jobs.document_languages(spark, medium).join(docs, "doc_id").where("held_out")
    )
    rows = held_out_df.drop("text").toPandas()
    assert len(rows) == pytest.approx(docs.count() / 3, rel=0.05)
    assert (rows.lang_pred == rows.lang).mean() > 0.99
    assert rows.rejected.mean() < 0.005 and rows.score.between(0, 1).all()


def test_single_word_scores_are_calibrated(spark, medium):
    docs = read_corpus(spark, medium, "documents")
    rng = random.Random(0)
    fitted_model = fit_language_model(docs.where(~jobs.is_held_out()))
    held_out_rows = collect_sorted_tuples(
        docs.where(jobs.is_held_out()), "lang", "text"
    )
    predictions = predict(
        fitted_model, [rng.choice(text.split()) for _, text in held_out_rows]
    )
    scores = np.array([score for _, score, _ in predictions])
    is_correct = np.array(
        [
            predicted[0] == expected[0]
            for predicted, expected in zip(predictions, held_out_rows)
        ]
    )
    for low, high in [(0.2, 0.6), (0.6, 0.9), (0.9, 1.01)]:
        in_bin = (low <= scores) & (scores < high)
        assert is_correct[in_bin].mean() == pytest.approx(
            scores[in_bin].mean(), abs=0.1
        )


def test_predictions_are_independent_of_held_out_labels_and_sources(spark, tiny):
    docs = read_corpus(spark, tiny, "documents")
    lang = F.when(jobs.is_held_out(), "xx").otherwise(F.col("lang"))
    modified_source = {
        "documents": docs.withColumns({"lang": lang, "source": F.lit("x")}).repartition(
            5
        )
    }
    assert_same_rows(
        *(
            collect_dicts(jobs.document_languages(spark, source))
            for source in (tiny, modified_source)
        )
    )


def test_prediction_uses_full_text(model):
    assert (
        predict(
            model,
            [f"{generate_text(2000, 1, 'north')} {generate_text(9000, 1, 'south')}"],
        )[0][0]
        == "south"
    )


def test_unknown_script_is_rejected_but_assigned_known_language(model):
    ((language, score, rejected),) = predict(model, ["Съешь же ещё этих булок 漢字"])
    assert language in LANGUAGES and score == 0 and rejected


def test_texts_without_letters_are_undetermined(model):
    texts = [None, "", " \n", "12 -- 🎧", "\N{COMBINING ACUTE ACCENT}"]
    assert predict(model, texts) == [("und", 0.0, True)] * 5
    assert predict(model, [None]) == [("und", 0.0, True)]


def test_handles_edge_case_texts_and_duplicate_rows(spark, model):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS))
    predictions_df = identify_languages(docs.unionByName(docs), model)
    undetermined = collect_sorted_tuples(
        predictions_df.where("lang_pred = 'und'").distinct(), "doc_id"
    )
    assert predictions_df.count() == 2 * len(EDGE_CASE_TEXTS) and undetermined == [
        (0,),
        (1,),
        (2,),
        (4,),
    ]


@pytest.mark.parametrize("dimensions", [2, 16])
def test_noisy_and_missing_labels_do_not_cause_false_rejections(spark, dimensions):
    docs = create_labelled_documents(
        spark, label=lambda n: LANGUAGES[(n + (n % 10 == 0)) % 3] if n % 7 else None
    )
    fitted_model = fit_language_model(docs, TrainingConfig(dimensions=dimensions))
    predictions = predict(
        fitted_model,
        [generate_text(30, -n, LANGUAGES[n % 3]) for n in range(1000, 1300)],
    )
    correct_and_accepted = [
        row[0] == LANGUAGES[n % 3] and not row[2]
        for n, row in enumerate(predictions, 1000)
    ]
    assert np.mean(correct_and_accepted) > 0.97


def test_threshold_is_raised_until_accepted_predictions_are_accurate(spark):
    # 40% of the texts are in a third language and have random, unpredictable labels.
    rng = random.Random(0)
    true_languages = rng.choices(LANGUAGES, [3, 3, 4], k=3000)
    labels = [
        rng.choice(LANGUAGES[:2]) if language == "west" else language
        for language in true_languages
    ]
    texts = [
        generate_text(20, n, language) for n, language in enumerate(true_languages)
    ]
    docs = documents(spark, texts[:2000], lang=labels.__getitem__)
    strict_model, lenient_model = (
        fit_language_model(docs, TrainingConfig(max_documents=500, max_loss=loss))
        for loss in (0.5, 0)
    )
    labelled_predictions = zip(predict(strict_model, texts[2000:]), labels[2000:])
    accepted_is_correct = [
        language == label
        for (language, _, rejected), label in labelled_predictions
        if not rejected
    ]
    assert len(accepted_is_correct) > 550 and np.mean(accepted_is_correct) > 0.98
    assert lenient_model.threshold == 0.5 < strict_model.threshold


@pytest.mark.parametrize(
    "size, label, expected", [(0, "a", "und"), (3, None, "und"), (1, "a", "a")]
)
def test_handles_minimal_or_empty_training_data(spark, size, label, expected):
    docs = create_labelled_documents(spark, size, lambda n: label)
    predictions = collect_sorted_tuples(
        identify_languages(docs, fit_language_model(docs)), "lang_pred", "rejected"
    )
    assert predictions == [(expected, False)] * size
