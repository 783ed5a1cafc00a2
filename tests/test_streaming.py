import json
import math
import shutil
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor, wait
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from earshot import jobs
from earshot.session import (
    ROCKSDB_STATE_STORE_PROVIDER,
    STATE_STORE_PROVIDER_KEY,
    create_local_dataframe,
)
from earshot.sources.messages import decode_messages, from_kafka, kafka_options
from earshot.sources.raw import read_table, table_path
from earshot.sources.tables import TableSpec
from earshot.sources.warehouse import Warehouse
from earshot.sql_twins import build_equivalent_sql
from earshot.streaming import outputs
from tests.comparing import (
    assert_same_rows,
    collect_by_key,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)
from tests.datasets import at, create_raw_df

NOON = at("2025-06-30 12:00")


def at_minute(n: float):
    return NOON + timedelta(minutes=n)


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "inbox")


@pytest.fixture
def deliver(spark, inbox):
    def append_rows(table, rows, **common_fields):
        df = create_raw_df(spark, table, rows, **common_fields).coalesce(1)
        df.write.mode("append").parquet(table_path(inbox, table))

    return append_rows


@pytest.fixture
def send(deliver):
    """Write synthetic messages, each given as (event id, minute, extra fields) or raw text."""
    offsets = count()

    def serialize_event(event_id, minute, fields=None):
        event = {"event_id": event_id, "user_id": "u", "episode_id": "e"}
        return json.dumps(
            event | {"timestamp": at_minute(minute).isoformat()} | (fields or {})
        )

    def send_messages(*messages):
        payloads = (
            msg if isinstance(msg, str) else serialize_event(*msg) for msg in messages
        )
        rows = [
            {"message_offset": next(offsets), "message_value": payload}
            for payload in payloads
        ]
        deliver(
            "event_messages",
            rows,
            message_partition=0,
            topic="t",
            broker_timestamp=NOON,
        )

    return send_messages


def test_decodes_only_valid_json_objects_and_well_typed_fields(spark):
    # Synthetic messages, most of them deliberately malformed.
    all_null = (None, None, None)
    cases = [
        (
            '{"event_id": " a", "skip_count": 3, "extra": {"event_id": "b"}}',
            (" a", 3, None),
        ),
        (
            '{"skip_count": "many", "event_id": "a", "timestamp": "soon"}',
            ("a", None, None),
        ),
        (
            '{"skip_count": 99999999999, "event_id": "a", "timestamp": 2025}',
            ("a", None, None),
        ),
        ('{"skip_count": {"n": 1}, "event_id": "a"}', ("a", None, None)),
        ('{"timestamp": "2025-06-30T14:00:00.000+02:00"}', (None, None, NOON)),
        ('{"timestamp": "2025-06-30T12:00:00"}', (None, None, NOON)),
        ('{"timestamp": "2025-02-30T12:00:00Z"}', all_null),
        ('{"event_id": "a", "skip_count": "many", "debug": {}', all_null),
        ('{"timestamp": "2025-06-30T12:00Z"}', (None, None, NOON)),
        ('{"timestamp": "2025-06-30T13:00+01"}', (None, None, NOON)),
        ('{"event_id": {"x": 1}, "skip_count": 1}', (None, 1, None)),
        ('{"event_id": ["a"], "skip_count": 1}', (None, 1, None)),
        ('{"event_id": 7, "skip_count": "1"}', all_null),
        ('{"event_id": true, "skip_count": 1.5}', all_null),
        ('{"event_id": "{\\"x\\":1}", "seal": "extra"}', ('{"x":1}', None, None)),
        ('{"event_id": "a"} trailing', all_null),
        ('{"event_id": "a"}] junk', all_null),
        ('{"event_id": "a"}]', all_null),
        ('{"event_id": "a"}, {"seal": 0}] junk', all_null),
        ('{"event_id": "a"}, {"event_id": "b"}', all_null),
        ('[{"event_id": "a"}]', all_null),
        ("{'event_id': 'a'}", all_null),
        *((payload, all_null) for payload in ("null", "7", "", None)),
    ]
    rows = [
        {"message_offset": n, "message_value": payload}
        for n, (payload, _) in enumerate(cases)
    ]
    decoded_df = decode_messages(create_raw_df(spark, "event_messages", rows))
    actual = collect_sorted_tuples(
        decoded_df, "message_offset", "event_id", "skip_count", "event_timestamp"
    )
    assert actual == [(n, *expected) for n, (_, expected) in enumerate(cases)]


def test_kafka_source_parses_options_and_matches_message_schema(spark):
    options = kafka_options("kafka://one.example:9092,two.example:9092/listening")
    assert options["kafka.bootstrap.servers"] == "one.example:9092,two.example:9092"
    assert options["subscribe"] == "listening"
    custom_options = kafka_options(
        "kafka://one.example/t?startingOffsets=earliest&maxOffsetsPerTrigger=9"
    )
    assert (
        custom_options["startingOffsets"],
        custom_options["maxOffsetsPerTrigger"],
    ) == ("earliest", "9")
    schema = """
        key binary, value binary, topic string, partition int, offset long, timestamp timestamp
    """
    messages_df = from_kafka(
        create_local_dataframe(spark, [(b"u", b"{}", "t", 1, 7, NOON)], schema)
    )
    assert messages_df.dtypes == create_raw_df(spark, "event_messages", []).dtypes
    assert collect_sorted_tuples(messages_df) == [(7, 1, "t", "u", "{}", NOON)]


def test_streaming_metrics_match_batch_for_closed_windows(spark, rough):
    event_times = run_sql(build_equivalent_sql("stream_dedup_events"), rough)[
        "event_timestamp"
    ].to_pylist()
    watermark = max(event_times) - timedelta(minutes=10)
    batch_windows = run_sql(
        build_equivalent_sql("window_metrics_backfill"), rough
    ).to_pylist()
    closed_windows = [row for row in batch_windows if row["window_end"] <= watermark]
    assert 0 < len(closed_windows) < len(batch_windows)
    assert_same_rows(
        collect_dicts(jobs.stream_window_metrics(spark, rough)), closed_windows
    )


def test_approx_distinct_listeners_within_tolerance_at_high_cardinality(
    spark, inbox, send
):
    send(
        *((f"e{n}", 0, {"user_id": f"u{n % 20_000}"}) for n in range(30_000)),
        ("closing", 20),
    )
    (window,) = collect_dicts(jobs.stream_window_metrics(spark, inbox))
    assert window["unique_listeners"] == pytest.approx(20_000, rel=0.03)
    assert (window["total_events"], window["unique_sessions"]) == (30_000, 0)


def test_stream_restores_open_windows_from_checkpoint(
    spark, inbox, send, warehouse_dir
):
    def read_windows():
        metrics_df = Warehouse(spark, warehouse_dir).read("silver", "window_metrics")
        return collect_sorted_tuples(metrics_df, "window_start", "total_events")

    send(("a", 0), ("on the edge", 5), ("b", 15), "not json")
    jobs.run_listening_stream(spark, inbox, warehouse_dir)
    assert read_windows() == [(at_minute(0), 1)]

    send(("too late", 4), ("late but in time", 6), ("c", 20))
    reconciliation_df = jobs.run_listening_stream(spark, inbox, warehouse_dir)
    assert read_windows() == [(at_minute(0), 1), (at_minute(5), 2)]
    assert collect_sorted_tuples(reconciliation_df) == [
        (None, 1, 0, 0, 0),
        (date(2025, 6, 30), 6, 6, 2, 3),
    ]
    assert len(list(Path(warehouse_dir, "checkpoints").iterdir())) == 2

    jobs.window_metrics_backfill(spark, inbox, warehouse_dir)
    assert read_windows() == [
        (at_minute(0), 2),
        (at_minute(5), 2),
        (at_minute(15), 1),
        (at_minute(20), 1),
    ]


def delete_last_commit(warehouse_dir: str) -> None:
    """Delete each checkpoint's latest commit to simulate a crash right after the last write."""
    for commits_dir in Path(warehouse_dir).glob("checkpoints/*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def test_batch_replay_after_crash_is_idempotent(spark, inbox, send, warehouse_dir):
    send(("a", 0), ("b", 15))
    for _ in range(2):
        deduped_df = jobs.stream_dedup_events(spark, inbox, warehouse_dir)
        reconciliation_df = jobs.run_listening_stream(spark, inbox, warehouse_dir)
        assert collect_sorted_tuples(reconciliation_df) == [
            (date(2025, 6, 30), 2, 2, 1, 1)
        ]
        assert collect_sorted_tuples(deduped_df, "event_id") == [("a",), ("b",)]
        delete_last_commit(warehouse_dir)


def test_sink_failure_stops_job_and_restart_recovers(spark, inbox, send, warehouse_dir):
    send(("a", 0), ("b", 15))
    blocking_file = Path(
        warehouse_dir, "silver/window_metrics/stream/window_date=2025-06-30"
    )
    blocking_file.parent.mkdir(parents=True)
    blocking_file.touch()
    with pytest.raises(StreamingQueryException):
        jobs.run_listening_stream(spark, inbox, warehouse_dir)
    assert spark.streams.active == []
    blocking_file.unlink()
    reconciliation_df = jobs.run_listening_stream(spark, inbox, warehouse_dir)
    assert collect_sorted_tuples(reconciliation_df) == [(date(2025, 6, 30), 2, 2, 1, 1)]


def test_rejects_new_checkpoint_for_existing_table(spark, inbox, send, warehouse_dir):
    send(("a", 0))
    jobs.stream_engagement_scores(spark, inbox, warehouse_dir)
    with pytest.raises(FileNotFoundError, match="has streamed before"):
        jobs.stream_engagement_scores(
            spark, inbox, warehouse_dir, checkpoint_dir=f"{inbox}-new"
        )


def test_deduplicates_events_across_restarts(spark, inbox, send, warehouse_dir):
    send(("a", 0, {"platform": "first"}), ("a", 0, {"platform": "second"}), ("b", 5000))
    jobs.stream_dedup_events(spark, inbox, warehouse_dir)
    send(
        ("a", 0, {"platform": "third"}),
        ("late original", 1),
        ("no user", 1, {"user_id": None}),
    )
    deduped_df = jobs.stream_dedup_events(spark, inbox, warehouse_dir)
    expected = [("a", "first"), ("b", None), ("late original", None)]
    assert collect_sorted_tuples(deduped_df, "event_id", "platform") == expected


def test_stream_compacts_small_files(spark, inbox, send, warehouse_dir, monkeypatch):
    monkeypatch.setattr(outputs, "BATCHES_PER_MERGE", 3)
    file_counts = []
    for event_id in "abcd":
        send((event_id, 0))
        deduped_df = jobs.stream_dedup_events(spark, inbox, warehouse_dir)
        file_counts.append(len(deduped_df.inputFiles()))
    assert file_counts == [1, 2, 1, 2]
    assert collect_sorted_tuples(deduped_df, "event_id") == [
        ("a",),
        ("b",),
        ("c",),
        ("d",),
    ]


def test_deduplicates_events_across_date_boundary(spark, inbox, send, warehouse_dir):
    for seconds_from_midnight in (-1, 1):
        send(("a", 720 + seconds_from_midnight / 60))
        deduped_df = jobs.stream_dedup_events(spark, inbox, warehouse_dir)
    assert collect_sorted_tuples(deduped_df, "event_id", "event_timestamp") == [
        ("a", at("2025-06-30 23:59:59"))
    ]


def test_failed_auth_attempts_and_blocks_persist_across_restarts(
    spark, inbox, deliver, warehouse_dir
):
    def run_batch(attempts):
        # Synthetic login attempts. Rows with the same IP address and minute are duplicates.
        rows = [
            {
                "audit_id": ord(address) * 1000 + n,
                "ip_address": address,
                "event_timestamp": at_minute(n),
            }
            for address, minutes in attempts.items()
            for n in minutes
        ]
        deliver("audit_events", rows, event_type="failed_auth")
        return collect_sorted_tuples(
            jobs.stream_failed_auth_blocks(spark, inbox, warehouse_dir)
        )

    # Address z simulates clock skew: its timestamp is one day ahead.
    assert (
        run_batch(
            {"a": [0, 1, 2, 3], "b": [0, 1, 2, 3], "c": [0, 1, 2, 3], "z": [1440]}
        )
        == []
    )
    assert run_batch({"a": [59], "b": [60], "c": [3]}) == [("a", at_minute(59), 5)]
    assert run_batch({"a": range(300, 310), "d": [719, 720, 721, 722]}) == [
        ("a", at_minute(59), 5)
    ]
    late_result = run_batch({"c": [-56], "d": [663]})
    assert late_result == [
        ("a", at_minute(59), 5),
        ("c", at_minute(3), 5),
        ("d", at_minute(722), 5),
    ]
    attempts_df = Warehouse(spark, warehouse_dir).read("silver", "failed_attempts")
    assert attempts_df.filter("ip_address = 'a'").count() == 4


def test_error_rate_alert_fires_once_per_window(spark, inbox, deliver, warehouse_dir):
    def run_batch(requests):
        rows = [
            {
                "request_id": request_id,
                "requested_at": at_minute(minute),
                "response_code": code,
            }
            for request_id, minute, code in requests
        ]
        deliver("api_requests", rows)
        windows_df = jobs.stream_error_rate_alerts(spark, inbox, warehouse_dir)
        alerts_df = Warehouse(spark, warehouse_dir).read("gold", "error_rate_alerts")
        return collect_sorted_tuples(
            windows_df, "request_count", "is_alert"
        ), collect_sorted_tuples(alerts_df, "window_start")

    exactly_five_percent = [(0, 0, 500), *((n, 1, 404) for n in range(1, 20))]
    first_result = run_batch([*exactly_five_percent, (20, 1, None), (21, 5, 503)])
    assert first_result == ([(1, True), (20, False)], [(at_minute(5),)])
    second_result = run_batch([(21, 5, 503), (22, 6, 503), (23, 2, 500)])
    assert second_result == (
        [(2, True), (21, True)],
        [(at_minute(0),), (at_minute(5),)],
    )
    run_batch([(24, 190, 200)])
    three_hours_late_result = run_batch([(22, 6, 503), (25, 9.9, 200), (26, 10, 500)])
    expected_windows = [(1, False), (1, True), (3, True), (21, True)]
    assert three_hours_late_result == (
        expected_windows,
        [(at_minute(0),), (at_minute(5),), (at_minute(10),)],
    )


def test_live_job_runs_until_stopped_and_skips_alerts_for_open_window(
    spark, inbox, deliver, warehouse_dir, settings
):
    settings({STATE_STORE_PROVIDER_KEY: ROCKSDB_STATE_STORE_PROVIDER})
    timestamps = [NOON, datetime.now(UTC) + timedelta(minutes=30)]
    requests = [
        {"request_id": n, "requested_at": ts} for n, ts in enumerate(timestamps)
    ]
    deliver("api_requests", requests, response_code=500)
    alerts_table = Warehouse(spark, warehouse_dir).table(
        TableSpec("gold", "error_rate_alerts")
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            jobs.stream_error_rate_alerts, spark, inbox, warehouse_dir, live=True
        )
        while not future.done() and not any(
            query.lastProgress for query in spark.streams.active
        ):
            wait([future], timeout=0.2)
        was_running = future.running()
        for query in spark.streams.active:
            query.stop()
    assert future.result().count() == 2 and was_running
    assert collect_sorted_tuples(alerts_table.read(), "window_start") == [(NOON,)]


def test_latency_alert_requires_two_consecutive_slow_windows(
    spark, inbox, deliver, warehouse_dir
):
    for minutes in ([0, 20], [5, 30], [6]):
        rows = [{"request_id": n, "requested_at": at_minute(n)} for n in minutes]
        deliver("api_requests", rows, latency_seconds=1.5)
        jobs.stream_latency_alerts(spark, inbox, warehouse_dir)
    alerts_df = Warehouse(spark, warehouse_dir).read("gold", "latency_alerts")
    assert collect_sorted_tuples(alerts_df, "window_start") == [(at_minute(5),)]


def test_p95_latency_rank_error_is_within_one_percent(spark, rough):
    latencies = defaultdict(dict)
    for request in collect_dicts(
        read_table(spark, rough, "api_requests").dropna(subset="latency_seconds")
    ):
        start = request["requested_at"] - (request["requested_at"] - NOON) % timedelta(
            minutes=5
        )
        latencies[start][request["request_id"]] = request["latency_seconds"]
    windows = collect_by_key(jobs.stream_latency_alerts(spark, rough), "window_start")
    assert windows.keys() == latencies.keys()
    slow_windows = {
        start for start, window in windows.items() if window["p95_latency"] > 1
    }
    for start, window in windows.items():
        sorted_latencies = sorted(latencies[start].values())
        min_rank = max(1, math.floor(0.94 * len(sorted_latencies)))
        max_rank = math.ceil(0.96 * len(sorted_latencies))
        assert window["request_count"] == len(sorted_latencies)
        assert (
            sorted_latencies[min_rank - 1]
            <= window["p95_latency"]
            <= sorted_latencies[max_rank - 1]
        )
        assert window["is_alert"] == (
            {start, start - timedelta(minutes=5)} <= slow_windows
        )


def test_scores_engagement_per_message_from_position_and_actions(spark, inbox, send):
    progress = {
        "completion_percentage": 25,
        "position_seconds": 3601,
        "rewind_count": 9,
    }
    send(
        ("a", 0, progress),
        ("b", 0, progress | {"position_seconds": 3600, "skip_count": 1}),
        "{",
    )
    scores = collect_sorted_tuples(jobs.stream_engagement_scores(spark, inbox))
    assert scores == [
        (0, 0, "a", 31 + 2 + 5),
        (0, 1, "b", 31 + 5 - 1.5),
        (0, 2, None, None),
    ]
