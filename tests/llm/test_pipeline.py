import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from earshot.llm import __main__ as command_line
from earshot.llm import jobs
from earshot.llm.corpus import read_corpus, materialize_to_storage, word_count
from tests.comparing import collect_dicts, collect_sorted_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tests.test_lost_tasks import fail_first_task_attempt


def run_pipeline(spark, docs) -> list:
    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize_to_storage(stage(spark, results[-1], ""), name))
    return results[1:]


def collect_doc_ids(df) -> set[int]:
    return {doc_id for (doc_id,) in collect_sorted_tuples(df, "doc_id")}


def test_each_stage_processes_previous_stage_output(spark):
    languages = list(SYLLABLES)
    originals = {n: generate_text(120, n, languages[n % 3]) for n in range(90)}
    # The email address is synthetic.
    originals[0] += " sam@example.org"
    duplicates = {90: originals[3], 93: replace_words(originals[6], 50)}
    non_alphabetic = dict(zip((100, 101, 102), EDGE_CASE_TEXTS))
    texts = originals | duplicates | non_alphabetic
    columns = {
        "lang": lambda n: languages[n % 3],
        "source": lambda n: "a" if n % 2 else None,
    }
    docs = documents(spark, texts, **columns)
    docs = with_conflicting_columns(docs.unionByName(docs.filter("doc_id = 1")))

    identified_df, deduplicated_df, masked_df, mixed_df, packed_df = run_pipeline(
        spark, docs
    )
    assert all(
        df.dtypes == docs.dtypes
        for df in (identified_df, deduplicated_df, masked_df, mixed_df)
    )
    assert collect_doc_ids(identified_df) == set(originals | duplicates)
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == list(
        originals.items()
    )
    originals[0] = originals[0].replace("sam@example.org", "[EMAIL]")
    assert collect_sorted_tuples(masked_df, "doc_id", "text", "n_chars") == [
        (n, t, len(t)) for n, t in originals.items()
    ]
    assert set(collect_sorted_tuples(mixed_df, "doc_id", "text")) < set(
        originals.items()
    )
    source_counts = dict(collect_sorted_tuples(mixed_df.groupBy("source").count()))
    assert source_counts == pytest.approx({"a": 90 * 5 / 7, None: 90 * 2 / 7}, abs=1.5)
    word_counts_df = mixed_df.groupBy("doc_id").agg(F.sum(word_count(F.col("text"))))
    assert collect_sorted_tuples(
        packed_df.groupBy("doc_id").sum("n_tokens")
    ) == collect_sorted_tuples(word_counts_df)
    assert collect_sorted_tuples(packed_df, "doc_id", "text") == collect_sorted_tuples(
        mixed_df, "doc_id", "text"
    )


def test_interrupted_run_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    def failing_stage(spark, docs, source):
        return docs.filter(F.assert_true(F.col("doc_id") < 2, "stopped").isNull())

    def run_stages(pii_stage, packing_stage):
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [("pii", pii_stage), ("packing", packing_stage)]
        )
        return corpus_pipeline.run_with_checkpoints(spark, source, str(tmp_path))

    # The email address is synthetic.
    source = {"documents": documents(spark, ["write to sam@example.org", "one", "two"])}
    with pytest.raises(Exception, match="stopped"):
        run_stages(corpus_pipeline.mask, failing_stage)
    packed_df = run_stages(failing_stage, corpus_pipeline.pack_documents)
    assert collect_sorted_tuples(packed_df, "doc_id", "text") == list(
        enumerate(["write to [EMAIL]", "one", "two"])
    )


def test_empty_corpus_returns_no_rows(spark):
    assert (
        collect_dicts(corpus_pipeline.run(spark, {"documents": documents(spark, [])}))
        == []
    )


def test_result_is_independent_of_partitioning_and_join_strategy(spark, tiny, settings):
    expected = collect_sorted_tuples(corpus_pipeline.run(spark, tiny))
    settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    repartitioned_source = {
        "documents": read_corpus(spark, tiny, "documents").repartition(5)
    }
    assert (
        len(expected) > 100
        and collect_sorted_tuples(corpus_pipeline.run(spark, repartitioned_source))
        == expected
    )


@pytest.mark.parametrize(
    "job", [jobs.deduplicated_passages, jobs.near_duplicate_groups]
)
def test_task_retries_do_not_change_results(spark, tiny, tmp_path, job):
    flaky_source = {
        "documents": fail_first_task_attempt(
            read_corpus(spark, tiny, "documents"), tmp_path
        )
    }
    assert collect_sorted_tuples(job(spark, flaky_source)) == collect_sorted_tuples(
        job(spark, tiny)
    )
    assert any(tmp_path.iterdir())


def test_cli_writes_job_output(spark, tiny, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(["source_mix", tiny, str(tmp_path / "mix")])
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "mix"))
    ) == collect_sorted_tuples(jobs.source_mix(spark, tiny))
