"""Tests for report thresholds, options and persisted output. SQL parity tests cover the defaults."""

import json
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from earshot import cli, jobs
from earshot.plans.reporting import analyses, build, marts
from earshot.sources.raw import read_table
from earshot.sources.warehouse import Warehouse
from earshot.sql_twins import has_sql_equivalent, build_equivalent_sql
from tests import brute_force
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.datasets import at, create_raw_df


def create_progress_tables(spark, progress_by_user: dict):
    rows = [
        {"user_id": u, "completion_percentage": p}
        for u, values in progress_by_user.items()
        for p in values
    ]
    return {"listening_events": create_raw_df(spark, "listening_events", rows)}


def build_sql_with_replacements(name, replacements: dict):
    sql = build_equivalent_sql(name)
    for old, new in replacements.items():
        assert old in sql
        sql = sql.replace(old, new)
    return sql


def test_users_at_threshold_get_higher_segment(spark):
    source = create_progress_tables(
        spark,
        {"a": [60.0] * 4, "b": [70.0] * 3, "c": [50.0], "d": [30.0], "e": [None] * 2},
    )
    segments = collect_sorted_tuples(
        jobs.user_engagement_summary(spark, source), "user_id", "user_segment"
    )
    assert [name.split()[0] for _, name in segments] == [
        "Power",
        "Active",
        "Regular",
        "Casual",
        "Regular",
    ]
    levels = collect_sorted_tuples(
        jobs.engagement_segments(spark, source), "engagement_segment", "user_count"
    )
    assert {name.split()[0]: n for name, n in levels} == {
        "High": 1,
        "Medium": 1,
        "Low": 2,
        "Very": 1,
    }


def test_progress_band_lower_bounds_are_inclusive(spark):
    source = create_progress_tables(
        spark, {"u": [-5.0, 9.99, 10.0, 25.0, 50.0, 75.0, 90.0, 250.0, None]}
    )
    bands = collect_sorted_tuples(
        jobs.skip_behavior_bands(spark, source), "band_order", "event_count"
    )
    assert bands == [(1, 2), (2, 1), (3, 1), (4, 1), (5, 1), (6, 2)]


def test_trending_respects_tenant_window_min_interactions_and_size(spark, rough):
    result = jobs.trending_episodes(
        spark, rough, tenant="org-000", hours=48, min_interactions=2, size=3
    )
    replacements = {
        "= DATE '2025-06-30'": "IN ('2025-06-29', '2025-06-30') AND tenant_id = 'org-000'",
        "interaction_count >= 10": "interaction_count >= 2",
        "rank <= 20": "rank <= 3",
    }
    assert result.count() == 3
    assert_matches_sql(
        result, build_sql_with_replacements("trending_episodes", replacements), rough
    )


def test_segment_engagement_filters_by_tenant_segment_and_days(spark, rough):
    result = jobs.tenant_segment_engagement(
        spark, rough, tenant="org-000", segment="power", days=7
    )
    replacements = {
        "06-01 00:00:00+00'": "06-24 00:00:00+00' AND tenant_id = 'org-000' AND user_type = 'power'"
    }
    assert result.count() == 1
    assert_matches_sql(
        result,
        build_sql_with_replacements("tenant_segment_engagement", replacements),
        rough,
    )


def test_catalog_ranking_filters_by_podcast_and_date_range(spark, rough):
    period = {"published_from": date(2025, 3, 1), "published_to": date(2025, 4, 30)}
    result = jobs.catalog_top_podcasts(spark, rough, size=5, **period)
    replacements = {
        "GROUP BY": "AND e.published_date BETWEEN '2025-03-01' AND '2025-04-30' GROUP BY",
        "rank <= 100": "rank <= 5",
    }
    assert_matches_sql(
        result, build_sql_with_replacements("catalog_top_podcasts", replacements), rough
    )
    fifth_row = collect_by_key(result, "rank")[5]
    filtered = jobs.catalog_top_podcasts(
        spark, rough, podcast_id=fifth_row["podcast_id"], **period
    )
    assert_same_rows(collect_dicts(filtered), [fifth_row | {"rank": 1}])


def test_search_filters_by_term_and_days_and_directory_paginates(spark, rough):
    result = jobs.episode_title_search(spark, rough, term="?", days=7)
    replacements = {"'AI'": "'?'", "2025-06-01": "2025-06-24"}
    assert_matches_sql(
        result, build_sql_with_replacements("episode_title_search", replacements), rough
    )
    page = jobs.podcast_directory(spark, rough, page_size=3, page=2)
    assert collect_sorted_tuples(page, "list_position") == [(4,), (5,), (6,)]


def test_download_estimates_avoid_floating_point_off_by_one(spark):
    episode = {
        "episode_id": "e",
        "title": "t" * 29,
        "description": "d" * 200,
        "duration_seconds": 3659,
    }
    source = {"rss_episodes": create_raw_df(spark, "rss_episodes", [episode])}
    estimate = jobs.download_estimates(spark, source, host_popularity=1.0)
    assert collect_sorted_tuples(estimate) == [
        (
            "e",
            5800,
            4060,
            7540,
            0.95,
            ["Consider a more descriptive title"],
        )
    ]


def test_freshness_status_changes_only_when_threshold_is_exceeded(spark, small):
    latest = collect_by_key(jobs.source_freshness(spark, small), "table_name")[
        "rss_feeds"
    ]["latest_record"]
    statuses = [
        collect_by_key(
            jobs.source_freshness(
                spark, small, checked_at=latest + timedelta(hours=hours)
            ),
            "table_name",
        )["rss_feeds"]["status"]
        for hours in (6, 12, 12.001)
    ]
    assert statuses == ["pass", "warn", "error"]


def test_quota_usage_handles_unlimited_zero_and_exhausted_quotas(spark):
    limits = {"free": -1, "none": 0, "full": 1, "room": 3, "paused": 3}
    tenants = [
        {"tenant_id": name, "max_podcasts": limit} for name, limit in limits.items()
    ]
    tenants[-1]["tenant_status"] = "suspended"
    source = {
        "tenants": create_raw_df(spark, "tenants", tenants, tenant_status="active"),
        "rss_feeds": create_raw_df(
            spark, "rss_feeds", [{"feed_url": n, "tenant_id": n} for n in limits]
        ),
        "rss_episodes": create_raw_df(spark, "rss_episodes", []),
        "api_requests": create_raw_df(spark, "api_requests", []),
    }
    usage = jobs.tenant_quota_usage(spark, source).filter("resource = 'podcasts'")
    assert collect_sorted_tuples(
        usage, "tenant_id", "utilization_percent", "can_add_one"
    ) == [
        ("free", None, True),
        ("full", 100.0, False),
        ("none", 0.0, False),
        ("paused", 33.33, False),
        ("room", 33.33, True),
    ]


@pytest.mark.parametrize(("limit", "seconds"), [(100, 3600), (3, 60)])
def test_rate_limit_replay_matches_brute_force(spark, rough, limit, seconds):
    requests = set(
        collect_sorted_tuples(
            read_table(spark, rough, "api_requests"),
            "client_ip",
            "requested_at",
            "request_id",
        )
    )
    requests_with_ip = [request for request in requests if request[0] is not None]
    counts = brute_force.accepted_in_window(
        requests_with_ip, limit, timedelta(seconds=seconds)
    )
    expected = [
        (
            request_id,
            client_ip,
            time,
            counts.get(request_id, 0),
            counts.get(request_id, 0) < limit,
        )
        for client_ip, time, request_id in requests
    ]
    assert limit in counts.values()
    assert collect_sorted_tuples(
        jobs.rate_limit_replay(spark, rough, limit=limit, window_seconds=seconds)
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("job", "alerting", "table", "key"),
    [
        (jobs.audit_severity_alerts, "is_suspicious", "security_alerts", "audit_id"),
    ],
)
def test_rerun_does_not_duplicate_alerts(
    spark, rough, warehouse_dir, job, alerting, table, key
):
    job(spark, rough, warehouse_dir)
    expected = collect_sorted_tuples(
        job(spark, rough, warehouse_dir).filter(alerting), key
    )
    assert (
        expected
        and collect_sorted_tuples(
            Warehouse(spark, warehouse_dir).read("gold", table), key
        )
        == expected
    )


def test_previews_show_latest_rows(spark, rough):
    previews = jobs.table_previews(spark, rough).filter(
        "table_name = 'listening_events'"
    )
    preview_ids = [
        json.loads(text)["event_id"]
        for _, text in collect_sorted_tuples(previews, "rank", "row_json")
    ]
    events = read_table(spark, rough, "listening_events")
    latest_events = collect_sorted_tuples(
        events, -F.unix_micros("event_timestamp"), "event_id"
    )[:3]
    assert preview_ids == [event_id for _, event_id in latest_events]


def test_failed_mart_does_not_block_other_marts(
    spark, tiny, warehouse_dir, monkeypatch
):
    row_counts = dict(
        collect_sorted_tuples(
            jobs.build_reporting_marts(spark, tiny, warehouse_dir).drop("layer")
        )
    )
    monkeypatch.setitem(build.TABLES, marts.USER_SUMMARY, (None, ()))
    rerun_counts = dict(
        collect_sorted_tuples(
            jobs.build_reporting_marts(spark, tiny, warehouse_dir).drop("layer")
        )
    )
    assert rerun_counts == row_counts | {"user_engagement_summary": None}
    warehouse = Warehouse(spark, warehouse_dir)
    assert (
        warehouse.read("gold", "user_engagement_summary").count()
        == row_counts["user_engagement_summary"]
    )
    errors = warehouse.read("artifacts", "run_results").filter("error IS NOT NULL")
    assert collect_sorted_tuples(errors, "model_name", "status") == [
        ("user_engagement_summary", "error")
    ]


def test_analysis_run_saves_remaining_reports_when_one_fails(
    spark, rough, warehouse_dir, monkeypatch
):
    monkeypatch.setitem(analyses.ANALYSES["exploration"], "broken", None)
    summary = collect_by_key(
        jobs.run_analysis_reports(spark, rough, warehouse_dir, target="dev"), "report"
    )
    assert summary.pop("broken")["status"] == "error" and len(summary) == 20
    for name, row in summary.items():
        saved = Warehouse(spark, f"{warehouse_dir}/dev").read("dev_reports", name)
        assert (row["status"], row["row_count"]) == ("success", saved.count())
        if has_sql_equivalent(name):
            assert_matches_sql(saved, build_equivalent_sql(name), rough)


def test_cli_parses_job_parameters():
    parse = cli.build_parser().parse_args
    snapshot_args = parse(
        ["podcast_snapshot", "in", "--run-dates", "2025-08-01", "2025-09-01"]
    )
    assert snapshot_args.run_dates == [date(2025, 8, 1), date(2025, 9, 1)]
    trending_args = parse(
        [
            "trending_episodes",
            "in",
            "--as-of",
            "2025-08-01T02:00+02:00",
            "--tenant",
            "7",
        ]
    )
    assert (trending_args.as_of, trending_args.tenant, trending_args.size) == (
        at("2025-08-01"),
        "7",
        20,
    )
    assert parse(
        ["run_listening_stream", "kafka://broker.example/topic", "--live"]
    ).live
    assert "5%" in cli.build_parser().format_help()


def test_cli_runs_job_and_exits_nonzero_on_failed_steps(
    spark, tiny, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    output = str(tmp_path / "result")
    assert cli.main(["top_active_users", tiny, "--size", "2", "--output", output]) == 0
    assert spark.read.parquet(output).count() == 2
    assert cli.main(["build_reporting_marts", str(tmp_path / "nowhere")]) == 1
