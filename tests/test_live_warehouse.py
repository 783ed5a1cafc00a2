import json
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from earshot import jobs
from earshot.plans.warehouse import facts, performance
from earshot.plans.warehouse.dimensions import read_unenriched_episodes, read_podcasts
from earshot.session import materialize
from earshot.sources.raw import (
    read_all_tables,
    conform_to_raw_schema,
    stream_table,
    table_path,
)
from earshot.sources.tables import Table
from earshot.sources.warehouse import Warehouse
from earshot.streaming import live_warehouse
from earshot.streaming.events import get_valid_events
from tests.comparing import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.datasets import at, create_raw_df


@pytest.fixture
def deliver(spark, tmp_path, warehouse_dir):
    def run_stream(tables: dict, messages):
        messages.write.mode("append").parquet(table_path(tmp_path, "event_messages"))
        stream = {
            "event_messages": stream_table(spark, str(tmp_path), "event_messages")
        }
        return jobs.stream_to_warehouse(spark, tables | stream, warehouse_dir)

    return run_stream


@pytest.fixture
def one_listen(spark):
    podcast = {"feed_url": "p", "title": "p"}
    event = {"event_id": "a", "episode_id": "e", "event_timestamp": at("2025-06-01")}
    defaults = {"ingestion_timestamp": at("2025-06-10")}
    return {
        "rss_feeds": create_raw_df(spark, "rss_feeds", [podcast], **defaults),
        "rss_episodes": create_raw_df(
            spark, "rss_episodes", [podcast], episode_id="e", **defaults
        ),
        "listening_events": create_raw_df(
            spark, "listening_events", [event], **defaults
        ),
    }


def test_incremental_runs_match_full_batch_build(spark, rough, deliver, warehouse_dir):
    tables = read_all_tables(spark, rough)
    messages = tables["event_messages"]
    # Deliver the newer messages first, so that some arrive out of order relative to stored data.
    is_newer = F.col("broker_timestamp") >= at("2025-07-01")
    deliver(tables, messages.filter(is_newer))
    metrics = deliver(tables, messages.filter(~is_newer))

    live_events = get_valid_events(messages).withColumnRenamed(
        "broker_timestamp", "ingestion_timestamp"
    )
    all_events = tables["listening_events"].unionByName(
        conform_to_raw_schema(live_events, "listening_events")
    )
    expected_df = jobs.podcast_performance_metrics(
        spark, tables | {"listening_events": all_events}
    )
    assert_same_rows(
        collect_dicts(metrics.drop("live_events", "last_event_at")),
        collect_dicts(expected_df),
    )
    assert (
        Warehouse(spark, warehouse_dir).read("bronze", "live_events").count()
        == messages.count()
    )


def test_corrections_reassign_events_between_podcasts_after_crash_recovery(
    spark, deliver, monkeypatch
):
    defaults = {"ingestion_timestamp": at("2025-06-10")}
    podcasts = [{"feed_url": name, "title": name} for name in "pq"]
    episodes = [podcast | {"episode_id": podcast["title"]} for podcast in podcasts]
    events = [
        {"event_id": event_id, "event_timestamp": at("2025-06-01")} for event_id in "ab"
    ]
    tables = {
        "rss_feeds": create_raw_df(spark, "rss_feeds", podcasts, **defaults),
        "rss_episodes": create_raw_df(spark, "rss_episodes", episodes, **defaults),
        "listening_events": create_raw_df(
            spark, "listening_events", events, episode_id="p", **defaults
        ),
    }

    def run_stream(*messages):
        # Synthetic messages that assign an event to episode q.
        fields = {"user_id": "u", "episode_id": "q", "timestamp": "2025-06-02T00:00Z"}
        rows = [
            {
                "message_value": json.dumps(fields | {"event_id": event_id}),
                "broker_timestamp": at(day),
            }
            for event_id, day in messages
        ]
        metrics = deliver(tables, create_raw_df(spark, "event_messages", rows))
        return collect_sorted_tuples(
            metrics, "podcast_title", "total_listening_events", *metrics.columns[-2:]
        )

    assert run_stream(("a", "2025-06-09")) == [
        ("p", 2, 1, at("2025-06-01")),
        ("q", 0, 0, None),
    ]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "replace", None)
        run_stream(("a", "2025-06-11"), ("c", "2025-06-11"), ("c", "2025-06-12"))
    assert run_stream() == [
        ("p", 1, 0, at("2025-06-01")),
        ("q", 2, 2, at("2025-06-02")),
    ]


@pytest.mark.parametrize(
    ("sent", "expected"),
    [([], (1, 0)), ([None], (1, 0)), (["a", "b", "b", None], (2, 2))],
)
def test_first_run_computes_metrics_once_for_any_input(
    spark, deliver, one_listen, monkeypatch, sent, expected
):
    # Synthetic messages; a message without an event_id is invalid.
    fields = {"user_id": "u", "episode_id": "e", "timestamp": "2025-06-02T00:00Z"}
    rows = [
        {"message_value": json.dumps(fields | {"event_id": event_id})}
        for event_id in sent
    ]
    messages = create_raw_df(
        spark, "event_messages", rows, broker_timestamp=at("2025-06-11")
    )
    rollup_spy = Mock(wraps=performance.podcast_performance)
    monkeypatch.setattr(live_warehouse, "podcast_performance", rollup_spy)
    metrics = deliver(one_listen, messages)
    assert collect_sorted_tuples(metrics, "total_listening_events", "live_events") == [
        expected
    ]
    assert rollup_spy.call_count == 1


def test_live_stream_initializes_metrics_before_first_message(
    spark, tiny, one_listen, warehouse_dir, monkeypatch
):
    source = one_listen | {
        "event_messages": stream_table(spark, tiny, "event_messages")
    }
    monkeypatch.setattr(
        live_warehouse, "run_outputs", Mock(side_effect=InterruptedError)
    )
    with pytest.raises(InterruptedError):
        jobs.stream_to_warehouse(spark, source, warehouse_dir, live=True)
    metrics = Warehouse(spark, warehouse_dir).table(performance.PERFORMANCE).read()
    assert collect_sorted_tuples(metrics, "total_listening_events", "live_events") == [
        (1, 0)
    ]


def test_fact_load_ranks_only_events_with_multiple_versions(
    spark, warehouse_dir, no_broadcasts, monkeypatch
):
    versions = [(str(n), 1.0) for n in range(100)] + [
        ("7", 2.0),
        (None, 3.0),
        (None, 4.0),
    ]
    events = [
        {"event_id": event_id, "completion_percentage": completion}
        for event_id, completion in versions
    ]
    defaults = {"ingestion_timestamp": at("2025-06-10")}
    source = {
        "rss_episodes": create_raw_df(spark, "rss_episodes", []),
        "listening_events": create_raw_df(
            spark, "listening_events", events, **defaults
        ),
    }
    original_latest_events = facts.latest_events
    ranked_inputs = []
    monkeypatch.setattr(
        facts,
        "latest_events",
        lambda df: ranked_inputs.append(df) or original_latest_events(df),
    )
    fact = jobs.fct_listening_events(spark, source, warehouse_dir)
    deduplicated = collect_sorted_tuples(fact, "event_id", "completion_percentage")
    assert len(deduplicated) == 101 and dict(deduplicated) == dict(versions)
    assert ranked_inputs[0].count() == 4
    assert all(path.endswith(".zstd.parquet") for path in fact.inputFiles())
    assert [table.spec for table in Warehouse(spark, warehouse_dir).tables("gold")] == [
        facts.FACT
    ]


def test_stored_fact_metrics_are_exact_despite_hash_collisions(
    spark, tiny, monkeypatch
):
    readers = (read_podcasts, read_unenriched_episodes, facts.read_fact)
    models = [materialize(read(spark, tiny), "model") for read in readers]
    expected = collect_dicts(performance.podcast_performance(*models))
    assert_same_rows(
        collect_dicts(performance.podcast_performance(*models, is_stored=True)),
        expected,
    )
    monkeypatch.setattr(performance, "_short_key", lambda: F.xxhash64("podcast_id") % 2)
    assert_same_rows(
        collect_dicts(performance.podcast_performance(*models, is_stored=True)),
        expected,
    )
