"""Test user features against hand-calculated expected values."""

import pytest

from earshot import jobs
from tests.brute_force import md5
from tests.comparing import collect_sorted_tuples
from tests.datasets import at, create_raw_df

COLUMNS = (
    "user_id time completion_percentage listening_duration_minutes podcast_id platform"
)
LISTENS = [
    # Covers the first and last timestamps of the feature window, a Saturday and a Sunday.
    ("mixed", "2025-04-02 00:00", 10.0, 15.0, "news", "ios"),
    ("mixed", "2025-06-30 23:59:59.999999", 9.0, 60.0, "news", "ios"),
    ("mixed", "2025-06-28 06:00", None, 14.0, "arts", "iOS"),
    ("mixed", "2025-06-29 12:00", 71.0, 61.0, "unknown", None),
    ("mixed", "2025-06-29 12:30", None, None, None, None),
    ("lapsed", "2025-04-01 23:59:59.999999", 90.0, 5.0, "news", "web"),
    ("lapsed", "2025-07-01 00:00", 90.0, 5.0, "news", "web"),
    *[("steady", "2025-05-05 18:00", 100.0, 5.0, "news", "web")] * 2,
    ("blank", "2025-05-05 05:59", None, None, None, None),
    ("blank", "2025-05-05 17:59", None, None, None, None),
]


@pytest.fixture(scope="module")
def features(spark):
    events = [dict(zip(COLUMNS.split(), listen, strict=True)) for listen in LISTENS]
    for event in events:
        podcast = event["podcast_id"]
        event |= {"event_timestamp": at(event.pop("time")), "episode_id": str(podcast)}
        event |= {"podcast_id": podcast and md5(podcast)}
    feeds = [
        {"feed_url": n, "raw_content": f"<category>{n}</category>"}
        for n in ("news", "arts")
    ]
    common_fields = {"title": "Show", "ingestion_timestamp": at("2025-03-01")}
    source = {
        "listening_events": create_raw_df(spark, "listening_events", events),
        "rss_feeds": create_raw_df(spark, "rss_feeds", feeds, **common_fields),
    }
    return lambda job: {
        user: tuple(values)
        for user, *values in collect_sorted_tuples(job(spark, source))
    }


def test_engagement_features(features):
    assert features(jobs.user_engagement_features) == {
        "mixed": pytest.approx((4 / 90, 5 / 90, 37.5, 0.3, 0.2, 0.6, 0.8)),
        "steady": pytest.approx((1 / 90, 2 / 90, 5, 1, 0, 0.5, 0.5)),
        "blank": pytest.approx((1 / 90, 2 / 90, 0, 0, 0, 0, 0.5)),
        "lapsed": (0,) * 7,
    }


def test_content_features(features):
    duration_stddev = ((2 * 22.5**2 + 2 * 23.5**2) / 3) ** 0.5
    assert features(jobs.user_content_features) == {
        "mixed": pytest.approx((0.2, 37.5, 1 / (1 + duration_stddev), 0.2, 0.2)),
        "steady": (0.1, 5, 0.5, 1, 0),
        "blank": (0, 0, 0.5, 0, 0),
        "lapsed": (0,) * 5,
    }


def test_platform_and_peak_hour_features(features):
    # Hour 12 ranks first. Hours 0, 6 and 23 tie, so the earliest two complete the top three.
    assert features(jobs.user_platform_features) == {
        "mixed": pytest.approx((2 / 3, 2 / 3, 1, 0, 3 / 5)),
        "steady": pytest.approx((1 / 3, 1, 0, 1, 0)),
        "blank": (0,) * 5,
        "lapsed": (0,) * 5,
    }


def test_churn_risk_and_preferences(features):
    def expected_risk(*retention_signals):
        return pytest.approx(1 - sum(retention_signals) / 3)

    assert features(jobs.user_churn_preferences) == {
        "mixed": (
            expected_risk(4 / 90, 0.3, 0.8),
            "focused",
            "long",
            "morning",
            "multi-platform",
        ),
        "steady": (
            expected_risk(1 / 90, 1, 1),
            "focused",
            "short",
            "evening",
            "single-platform",
        ),
        "blank": (
            expected_risk(1 / 90, 1),
            "focused",
            "long",
            "evening",
            "single-platform",
        ),
        "lapsed": (expected_risk(1), "focused", "long", "evening", "single-platform"),
    }
