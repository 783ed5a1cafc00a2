"""Test service and security reports on synthetic logs against hand-calculated values."""

import json
from datetime import date, timedelta

from earshot import jobs
from earshot.sources.warehouse import Warehouse
from tests.comparing import collect_sorted_tuples
from tests.datasets import at, create_raw_df

MIDNIGHT = at("2025-06-30")


def at_minute(n: float):
    return MIDNIGHT + timedelta(minutes=n)


def create_requests(spark, *entries):
    """Create an API request log with two copies of each (time, response code, latency) entry."""
    columns = ("requested_at", "response_code", "latency_seconds")
    rows = [
        dict(zip(columns, entry)) | {"request_id": n} for n, entry in enumerate(entries)
    ]
    return {"api_requests": create_raw_df(spark, "api_requests", rows * 2)}


def test_each_slo_uses_its_own_rolling_window(spark):
    log = [
        (at("2025-05-31"), 500, 0.5),
        (at("2025-06-29"), 499, None),
        (MIDNIGHT, 200, 0.49),
    ]
    calls = [
        (at("2025-06-23"), 99.0),
        (at("2025-06-24"), 100.0),
        *[(MIDNIGHT, 99.0)] * 19,
    ]
    calls = [{"logged_at": time, "inference_time_ms": ms} for time, ms in calls]
    source = create_requests(spark, *log) | {
        "inference_log": create_raw_df(spark, "inference_log", calls)
    }
    assert collect_sorted_tuples(
        jobs.service_level_report(spark, source).drop("attainment", "goal")
    ) == [
        ("api_availability", date(2025, 5, 31), 1, 0, False),
        ("api_availability", date(2025, 6, 29), 2, 1, False),
        ("api_availability", date(2025, 6, 30), 2, 2, True),
        ("api_latency", date(2025, 5, 31), 1, 0, False),
        ("api_latency", date(2025, 6, 30), 1, 1, True),
        ("ml_inference_latency", date(2025, 6, 23), 1, 1, True),
        ("ml_inference_latency", date(2025, 6, 24), 2, 1, False),
        ("ml_inference_latency", date(2025, 6, 30), 20, 19, True),
    ]


def test_endpoint_exactly_at_thresholds_is_healthy(spark):
    log = [(MIDNIGHT, None, 0.5), *[(MIDNIGHT, 499, 1.0)] * 18, (MIDNIGHT, 200, 1.5)]
    ((*summary, p95, errors, success_rate, is_slow, is_unreliable),) = (
        collect_sorted_tuples(
            jobs.endpoint_health_summary(spark, create_requests(spark, *log))
        )
    )
    assert summary == [None, 20, 1.0, 0.5, 1.5] and round(p95, 9) == 1.025
    assert (errors, success_rate, is_slow, is_unreliable) == (1, 0.95, False, False)


def test_incidents_span_adjacent_breaches_and_alert_once(spark, warehouse_dir):
    log = [
        (at_minute(-5), 500),
        (at_minute(0), 200),
        (at_minute(4.99), 503),
        (at_minute(5), None),
    ]
    log += [(at_minute(10), 500), *[(at_minute(10), 200)] * 99, (at_minute(15), 500)]
    assert collect_sorted_tuples(
        jobs.availability_incidents(spark, create_requests(spark, *log), warehouse_dir)
    ) == [
        (at_minute(-5), at_minute(0), at_minute(5), 3, 2, 1 / 3, 0, False),
        (at_minute(15), at_minute(20), at_minute(20), 1, 1, 0, 0, True),
    ]
    log += [(at_minute(-6), 500), (at_minute(25), 500)]
    updated_incidents = jobs.availability_incidents(
        spark, create_requests(spark, *log), warehouse_dir
    )
    expected = [(at_minute(-10), False), (at_minute(15), False), (at_minute(25), True)]
    assert (
        collect_sorted_tuples(updated_incidents, "incident_start", "is_open")
        == expected
    )
    alerts = Warehouse(spark, warehouse_dir).read("gold", "availability_alerts")
    assert collect_sorted_tuples(alerts, "incident_start") == [
        (at_minute(-5),),
        (at_minute(15),),
        (at_minute(25),),
    ]


def test_security_summary_counts_ip_blocks_across_midnight(spark):
    failures = {"a": [-61, -60.5, -3, -2, -1, 1, 2], "b": [-500], None: [0] * 5}
    entries = [
        (address, n, "failed_auth") for address in failures for n in failures[address]
    ]
    rows = [
        {
            "audit_id": n,
            "ip_address": address,
            "event_timestamp": at_minute(minute),
            "event_type": event_type,
        }
        for n, (address, minute, event_type) in enumerate(
            [*entries, ("a", 3000, "login")]
        )
    ]
    source = {"audit_events": create_raw_df(spark, "audit_events", rows * 2)}
    assert collect_sorted_tuples(jobs.daily_security_summary(spark, source)) == [
        (date(2025, 6, 29), 6, 6, 5, 0, 0),
        (date(2025, 6, 30), 7, 2, 2, 1, 1),
        (date(2025, 7, 2), 1, 0, 0, 0, 1),
    ]


def test_event_is_late_once_watermark_reaches_window_end(spark):
    # Each pair is (arrival time, event time) in minutes.
    timings = [(15, 15), (15.5, 0), (16, 4.5), (16, 5), (16.5, 60), (17, 49)]
    event = {"event_id": "e", "user_id": "u", "episode_id": "p"}
    rows = [
        {
            "message_offset": offset,
            "broker_timestamp": at_minute(arrival_minute),
            "message_value": json.dumps(
                event | {"timestamp": at_minute(event_minute).isoformat()}
            ),
        }
        for offset, (arrival_minute, event_minute) in enumerate(timings)
    ]
    late_events = jobs.late_event_audit(
        spark, {"event_messages": create_raw_df(spark, "event_messages", rows)}
    )
    assert collect_sorted_tuples(
        late_events, "message_offset", "window_end", "watermark", "delay_seconds"
    ) == [
        (2, at_minute(5), at_minute(5), 690),
        (5, at_minute(50), at_minute(50), -1920),
    ]


def test_p95_is_interpolated_for_model_latency_but_not_query_time(spark):
    calls = [{"inference_time_ms": 10.0 * n, "is_cached": n < 5} for n in range(20)]
    runs = [{"query_hash": "a", "execution_time": float(n)} for n in range(20)]
    runs.append({"query_hash": "b", "execution_time": 3.0})
    source = {
        "inference_log": create_raw_df(
            spark, "inference_log", calls, model_name="m", throughput_rps=2
        ),
        "query_log": create_raw_df(spark, "query_log", runs),
    }
    assert collect_sorted_tuples(jobs.inference_latency_report(spark, source)) == [
        ("m", 20, 95, 180.5, 190, 2, 2, None, 0.25)
    ]
    baselines = jobs.query_time_baselines(spark, source)
    assert collect_sorted_tuples(baselines, "run_count", "avg_time", "p95_time") == [
        (1, 3, 3),
        (20, 9.5, 19),
    ]
