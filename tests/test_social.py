"""Tests for social reports, using synthetic mentions and hand-calculated expected values."""

from datetime import date

import pytest
from pytest import approx

from earshot import jobs
from tests.comparing import collect_sorted_tuples
from tests.datasets import at, create_raw_df

COLUMNS = (
    "mention_id podcast_id platform sentiment_score follower_count mention_timestamp"
)
MENTIONS = [
    ("m1", "the_show", "x", 0.8, 5000, at("2025-06-24 00:00")),
    ("m2", "the_show", "x", 0.6, 4999, at("2025-06-24 00:59")),
    ("m3", "the_show", None, 0.4, 1000, at("2025-06-30 23:59")),
    ("m4", "other", "y", 0.5, 500, at("2025-06-23 23:59")),
    ("m5", "other", "y", 0.3, 499, at("2025-07-01 00:00")),
    ("m6", None, "y", None, None, None),
    ("m0", None, "y", 0.4, None, at("2025-06-30 23:00")),
]


@pytest.fixture(scope="module")
def report(spark):
    mention_rows = [
        dict(zip(COLUMNS.split(), mention, strict=True)) for mention in MENTIONS
    ]
    feeds = [
        ("The Show", 20),
        ("THE SHOW", 19),
        ("Other", 15),
        ("other", 14),
        (" Other", 99),
    ]
    feed_rows = [
        {"feed_url": title, "title": title, "episode_count": n} for title, n in feeds
    ]
    source = {
        "social_mentions": create_raw_df(spark, "social_mentions", mention_rows),
        "rss_feeds": create_raw_df(
            spark, "rss_feeds", feed_rows, ingestion_timestamp=at("2025-03-01")
        ),
    }
    return lambda job, *columns: collect_sorted_tuples(job(spark, source), *columns)


def test_sentiment_by_podcast(report):
    assert report(jobs.podcast_sentiment) == [
        (None, 2, 0.4, 0.4, 0.4, None, 0, 1),
        ("other", 2, 0.4, 0.3, 0.5, approx(0.02**0.5), 0, 1),
        ("the_show", 3, approx(0.6), 0.4, 0.8, approx(0.2), 1, 1),
    ]


def test_notable_mentions_break_ties_by_id_and_exclude_nulls(report):
    ids_by_type = {
        "Most Negative": "503",
        "Most Positive": "124",
        "Widest Reach": "12345",
    }
    expected = [
        (kind, rank, f"m{n}")
        for kind in ids_by_type
        for rank, n in enumerate(ids_by_type[kind], 1)
    ]
    assert (
        report(jobs.notable_mentions, "mention_type", "rank", "mention_id") == expected
    )


def test_influence_tier_lower_bounds_are_inclusive(report):
    assert report(jobs.influence_tiers) == [
        ("High Influence (5K+)", 1, 0.8, 5000, 5000),
        ("Low Influence (500-1K)", 1, 0.5, 500, 500),
        ("Medium Influence (1K-5K)", 2, 0.5, 5999, 2999.5),
        ("Micro Influence (<500)", 1, 0.3, 499, 499),
    ]


def test_sentiment_category_lower_bounds_are_inclusive(report):
    columns = (
        "sentiment_category",
        "mention_count",
        "total_potential_reach",
        "min_reach",
    )
    assert report(jobs.sentiment_reach, *columns) == [
        ("All", 7, 11998, 499),
        ("Negative", 1, 499, 499),
        ("Neutral", 3, 1500, 500),
        ("Positive", 1, 4999, 4999),
        ("Very Positive", 1, 5000, 5000),
    ]


def test_days_and_hours_are_in_utc(report):
    assert report(jobs.daily_mention_trend) == [
        (None, 1, None, None),
        (date(2025, 6, 23), 1, 0.5, 500),
        (date(2025, 6, 24), 2, 0.7, 9999),
        (date(2025, 6, 30), 2, 0.4, 1000),
        (date(2025, 7, 1), 1, 0.3, 499),
    ]
    assert report(jobs.mention_hour_profile) == [
        (None, 23, 1, 0.4),
        ("x", 0, 2, 0.7),
        ("y", None, 1, None),
        ("y", 0, 1, 0.3),
        ("y", 23, 2, 0.45),
    ]


def test_mentions_join_to_every_feed_with_matching_slug(report):
    assert report(jobs.episode_tier_sentiment) == [
        ("High Episode Count (20+)", 3, approx(0.6), 20),
        ("Low Episode Count (<15)", 2, 0.4, 14),
        ("Medium Episode Count (15-19)", 5, approx(0.52), 17.4),
    ]


def test_weekly_window_includes_start_and_excludes_end(report):
    assert report(jobs.weekly_mention_trends) == [
        ("platform", 1, "x", 2, 0.7, 0.6, 0.8, 9999),
        ("platform", 2, "y", 1, 0.4, 0.4, 0.4, None),
        ("platform", 3, None, 1, 0.4, 0.4, 0.4, 1000),
        ("podcast", 1, "the_show", 3, approx(0.6), 0.4, 0.8, 10999),
    ]


def test_platform_sentiment_counts_each_score_in_one_band(report):
    bands = ("very_positive", "positive", "neutral", "negative", "favorable_mentions")
    assert report(
        jobs.social_sentiment_by_platform, "platform", "total_mentions", *bands
    ) == [
        (None, 1, 0, 0, 1, 0, 0),
        ("x", 2, 1, 1, 0, 0, 1),
        ("y", 4, 0, 0, 2, 1, 0),
    ]


def test_social_profile_derives_join_key_from_untrimmed_title(report):
    columns = ("podcast_title", "podcast_maturity", "total_mentions", "total_reach")
    assert report(jobs.podcast_social_profile, *columns) == [
        (" Other", "Established", 0, None),
        ("Other", "Growing", 2, 999),
        ("THE SHOW", "Growing", 3, 10999),
        ("The Show", "Established", 3, 10999),
        ("other", "Growing", 2, 999),
    ]
