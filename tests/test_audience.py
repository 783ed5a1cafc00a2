"""Test audience reports against manually calculated values."""

from datetime import date

import pytest
from pytest import approx

from earshot import jobs
from tests.brute_force import md5
from tests.comparing import collect_sorted_tuples
from tests.datasets import at, create_raw_df

COLUMNS = "event_id user_id episode_id event_type completion_percentage platform user_type time"
EVENTS = [
    # Expected engagement scores: 95 (duplicate counted once), 62, 100, 8.4 and null.
    *[("1", "ann", "long", "complete", 80.0, "android", "power", "2025-06-30 23:00")]
    * 2,
    ("2", "ann", "short", "download", 50.0, "android", "casual", "2025-06-30 22:59"),
    ("3", "bo", "long", "play", 90.0, "ios", None, "2025-06-30 00:00"),
    ("4", "bo", "short", "play", 8.0, None, None, "2025-06-29 00:00"),
    ("5", "cy", "unknown", "play", None, None, "casual", "2025-07-01 00:00"),
]


@pytest.fixture(scope="module")
def report(spark):
    events = [dict(zip(COLUMNS.split(), event, strict=True)) for event in EVENTS]
    for event in events:
        event |= {
            "event_timestamp": at(event.pop("time")),
            "session_id": event["event_id"],
        }
        event["podcast_id"] = event["episode_id"]
    ingestion_metadata = {"ingestion_timestamp": at("2025-06-30")}
    durations = {"long": 3600, "short": 63}
    episodes = [
        {"episode_id": n, "title": n, "duration_seconds": durations[n]}
        for n in durations
    ]
    ratings = [
        {"episode_id": "long", "rating": 0.75},
        {"episode_id": "short", "rating": 0.25},
    ]
    event_defaults = {
        "tenant_id": "t",
        "listening_duration_minutes": 30.0,
        "skip_count": 2,
        **ingestion_metadata,
    }
    source = {
        "listening_events": create_raw_df(
            spark, "listening_events", events, **event_defaults
        ),
        "rss_episodes": create_raw_df(
            spark, "rss_episodes", episodes, feed_url="f", **ingestion_metadata
        ),
        "rss_feeds": create_raw_df(
            spark,
            "rss_feeds",
            [{"feed_url": "f", "title": "Show"}],
            **ingestion_metadata
        ),
        "episode_performance": create_raw_df(spark, "episode_performance", ratings),
        "social_mentions": create_raw_df(spark, "social_mentions", []),
        "tenants": create_raw_df(
            spark, "tenants", [{"tenant_id": "t"}, {"tenant_id": "idle"}]
        ),
    }
    return lambda job, *columns: collect_sorted_tuples(job(spark, source), *columns)


def test_platform_metrics(report):
    assert [
        row[1:] for row in report(jobs.event_breakdowns) if row[0] == "platform"
    ] == [
        (None, 2, 2, 8, 8, 8, None, 0),
        ("android", 3, 1, 70, 50, 80, approx(300**0.5), 2),
        ("ios", 1, 1, 90, 90, 90, None, 1),
    ]
    assert report(jobs.platform_performance) == [
        (None, 2, 2, 2, 8, None, 0, 1, approx(100 / 3)),
        ("android", 3, 1, 2, 70, approx(300**0.5), 2, 3, 50),
        ("ios", 1, 1, 1, 90, None, 1, 1, approx(100 / 6)),
    ]


def test_top_n_rankings_and_tie_breaking(report):
    assert report(jobs.top_active_users) == [
        (1, "ann", 3, 2, 70, 80, 50, 1, 0),
        (2, "bo", 2, 2, 49, 90, 8, 1, 0),
        (3, "cy", 1, 1, None, None, None, 0, 0),
    ]
    assert report(jobs.top_episodes_by_listens) == [
        (1, "long", 3, 2, approx(250 / 3), 1),
        (2, "short", 2, 2, 29, 0),
        (3, "unknown", 1, 1, None, 0),
    ]
    assert report(jobs.content_diversity_leaders) == [
        (1, "bo", 2, 2, 1),
        (2, "ann", 2, 3, 2 / 3),
    ]
    assert report(jobs.top_platform_user_types) == [
        (1, "android", "power", 2, 80),
        (2, "android", "casual", 1, 50),
        (3, "ios", None, 1, 90),
        (4, None, "casual", 1, None),
        (5, None, None, 1, 8),
    ]


def test_user_type_segment_thresholds_are_exclusive(report):
    assert report(jobs.user_type_segments) == [
        (None, 2, 1, 49, 30, 33.33, "low"),
        ("casual", 2, 2, 50, 30, 33.33, "low"),
        ("power", 2, 1, 80, 30, 33.33, "medium"),
    ]


def test_last_hour_window_includes_start_and_excludes_end(report):
    expected = [
        ("platform", "android", 2, 1, 1, 80),
        ("user_type", "power", 2, 1, 1, 80),
    ]
    assert report(jobs.last_hour_activity) == expected


def test_event_context_includes_duplicates_and_null_platforms(report):
    columns = ("user_total_events", "episode_avg_completion", "platform_total_events")
    long_avg_completion = approx(250 / 3)
    assert [
        row[1:] for row in report(jobs.events_with_context, "event_id", *columns)
    ] == [
        *[(3, long_avg_completion, 3)] * 2,
        *[(3, 29, 3), (2, long_avg_completion, 1), (2, 29, 2), (1, None, 2)],
    ]


def test_fact_table_reports_use_deduplicated_events(report):
    assert report(jobs.engagement_dashboard) == [
        ("event_type", "complete", 1, 95),
        ("event_type", "download", 1, 62),
        ("event_type", "play", 3, 54.2),
        ("platform", None, 2, 8.4),
        ("platform", "android", 2, 78.5),
        ("platform", "ios", 1, 100),
        ("total", None, 5, 66.4),
    ]
    metrics = (md5("f"), "Show", "General", "Unknown", 2, 30.6, 4, 2, 4, 1, 0.57, 66.4)
    assert report(jobs.podcast_performance_metrics) == [metrics]


def test_daily_report_counts_each_episode_rating_once(report):
    assert report(jobs.daily_tenant_podcast_report) == [
        (md5("f"), "t", date(2025, 6, 29), 0, 1, 0.5, 0.25, 8.4),
        (md5("f"), "t", date(2025, 6, 30), 1, 2, 1.5, 0.5, approx(257 / 3)),
    ]


def test_tenant_dashboard_compares_last_two_days(report):
    assert [row[:4] for row in report(jobs.tenant_dashboard_metrics)] == [
        ("idle", "avg_completion", None, None),
        ("idle", "total_events", 0, 0),
        ("idle", "unique_users", 0, 0),
        ("t", "avg_completion", 75, 67),
        ("t", "total_events", 4, 3),
        ("t", "unique_users", 2, 1),
    ]


def test_system_metrics_and_tenant_totals(report):
    assert report(jobs.system_metrics) == [(1, 2, 6, 3, 61.6, 2, 2, 0, None, 0)]
    assert report(jobs.tenant_totals) == [
        ("idle", 0, 0, None, 0, None, None),
        ("t", 6, 3, 61.6, 0, None, None),
    ]


def test_daily_user_engagement_uses_deduplicated_events(report):
    assert report(jobs.daily_user_engagement) == [
        ("ann", "t", date(2025, 6, 30), 60, 2, 2, approx(0.65)),
        ("bo", "t", date(2025, 6, 29), 30, 1, 1, approx(0.08)),
        ("bo", "t", date(2025, 6, 30), 30, 1, 1, approx(0.9)),
        ("cy", "t", date(2025, 7, 1), 30, 1, 1, None),
    ]


def test_one_hour_episode_is_long_without_bonus_and_skip_penalty_is_tiered(report):
    assert report(jobs.top_episodes_by_engagement) == [
        (1, "Show", "long", "long", 2, 97.5),
        (2, "Show", "short", "short", 2, 35.2),
    ]
    assert report(jobs.engagement_score_with_actions) == [
        ("1", 3600, 1, 95 - 6),
        ("2", 63, 1, 62 - 4),
        ("3", 3600, 1.1, 97.9),
        ("4", 63, 1.05, 6.3),
        ("5", 0, 1.05, None),
    ]


def test_popularity_counts_listeners_with_playback_progress(report):
    expected = [("t", 1, "long", 2, 0.5), ("t", 2, "short", 2, 0.4)]
    assert report(jobs.popular_fallback_recommendations) == expected
