"""Test that results stay correct when tasks fail partway through and are retried."""

import pytest
from pyspark import TaskContext

from earshot import jobs
from earshot.sources.raw import read_all_tables
from earshot.sql_twins import build_equivalent_sql
from tests.comparing import assert_matches_sql


def fail_first_task_attempt(df, marker_dir):
    """Return the same rows, but fail each task's first attempt halfway through its first batch."""

    def inject_failure(batches):
        task_context = TaskContext.get()
        for batch in batches:
            yield batch.slice(0, len(batch) // 2)
            if task_context.attemptNumber() == 0:
                (marker_dir / str(task_context.taskAttemptId())).touch()
                raise RuntimeError("lost on purpose")
            yield batch.slice(len(batch) // 2)

    return df.mapInArrow(inject_failure, df.schema)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("ingest_listening_events", "listening_events"),
        ("events_with_context", "listening_events"),
        ("podcast_monthly_rollup", "rss_episodes"),
        ("query_time_baselines", "query_log"),
    ],
)
def test_job_matches_equivalent_sql_after_task_retries(
    spark, tiny, tmp_path, name, table
):
    source = read_all_tables(spark, tiny)
    source[table] = fail_first_task_attempt(source[table], tmp_path)
    assert_matches_sql(
        getattr(jobs, name)(spark, source), build_equivalent_sql(name), tiny
    )
    assert any(tmp_path.iterdir())
