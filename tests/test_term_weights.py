from earshot.ml import term_weights
from earshot.session import create_local_dataframe
from tests.comparing import collect_sorted_tuples


def test_counts_terms_per_document_without_aggregation(spark, monkeypatch):
    monkeypatch.setattr(term_weights, "materialize", lambda df, label: df)
    texts = [("a", "Zoo news, the zoo NEWS zoo"), ("b", "the"), ("c", "Öl")]
    corpus = term_weights.Corpus.of(
        create_local_dataframe(spark, texts, "id string, text string"), "id"
    )
    assert (
        "Aggregate" not in corpus.counts._jdf.queryExecution().executedPlan().toString()
    )
    assert collect_sorted_tuples(corpus.documents) == [("a",), ("b",), ("c",)]
    assert collect_sorted_tuples(corpus.counts) == [
        ("a", "news", 2),
        ("a", "news zoo", 2),
        ("a", "zoo", 3),
        ("a", "zoo news", 2),
        ("c", "öl", 1),
    ]
