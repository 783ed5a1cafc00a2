from datetime import date

import pytest
from pyspark.sql import functions as F

from earshot.functions.engagement import (
    engagement_score,
    live_engagement_score,
    platform_weight,
    register_sql_functions,
)
from earshot.functions.keys import fingerprint, in_holdout, title_slug
from earshot.functions.numeric import bucketize, clip, round_half_up
from earshot.functions.text import (
    tokenize,
    append_bigrams,
    word_count,
    lexicon_sentiment,
)
from earshot.functions.utc import utc_date, utc_hour, utc_midnight
from earshot.session import create_local_dataframe
from tests.comparing import collect_dicts
from tests.datasets import at


def assert_cases(spark, schema, expression, cases):
    """Check the expression against each case: a tuple of inputs followed by the expected value."""
    df = create_local_dataframe(spark, [case[:-1] for case in cases], schema)
    results = [
        row["result"] for row in collect_dicts(df.select(expression.alias("result")))
    ]
    expected = [
        pytest.approx(c[-1]) if isinstance(c[-1], float) else c[-1] for c in cases
    ]
    assert results == expected


SCORE_INPUTS = "p double, seconds int, w double, s int, r int"
SCORE_CASES = [
    (None, 100, 1.0, 0, 0, None),
    (-12.5, 100, 1.0, 0, 0, 0.0),
    (0.0, 100, 1.0, 0, 0, 0.0),
    (24.99, 4000, 1.0, 0, 0, 25.0),
    (25.0, 3600, 1.0, 0, 0, 31.0),
    (25.0, 3601, 1.0, 0, 0, 33.0),
    (49.99, 100, 1.0, 0, 0, 51.0),
    (50.0, None, 1.0, None, None, 62.0),
    (79.99, 3601, 1.0, 0, 0, 83.0),
    (80.0, 100, 0.9, 0, 0, 85.5),
    (80.0, 100, 1.05, 0, 0, 99.8),
    (250.0, 3601, 1.1, 0, 0, 100.0),
    (90.0, 100, 1.0, 9, 1, 82.0),
    (90.0, 100, 1.0, 5, 9, 90.0),
    (60.0, 100, 1.0, 9, 9, 66.0),
    (30.0, 100, 1.0, 9, 9, 32.0),
    (10.0, 100, 1.0, 9, 9, 8.0),
    (1.0, 100, 1.0, 9, 0, 0.0),
]
LIVE_SCORE_CASES = [
    (None, 0, 1.0, 0, 0, None),
    (2.0, 0, 1.0, 9, 0, 0.0),
    (24.5, 4000, 1.0, None, 9, 27.5),
    (25.0, 3600, 1.0, 0, 0, 31.0),
    (49.0, 3601, 1.0, 1, 1, 61.3),
    (50.01, None, 1.0, 0, 0, 62.006),
    (80.0, 3601, 1.0, 0, 3, 100.0),
]


def test_engagement_score_at_bucket_boundaries_and_caps(spark):
    assert_cases(
        spark,
        SCORE_INPUTS,
        engagement_score("p", "seconds", "w", "s", "r"),
        SCORE_CASES,
    )


def test_live_score_at_bucket_boundaries_and_caps(spark):
    score = live_engagement_score("p", "seconds", "s", "r")
    assert_cases(spark, SCORE_INPUTS, score, LIVE_SCORE_CASES)


def test_sql_functions_match_dataframe_api_scores(spark):
    register_sql_functions(spark)
    assert_cases(
        spark,
        SCORE_INPUTS,
        F.expr("engagement_score(p, seconds, w, s, r)"),
        SCORE_CASES,
    )
    live_score = F.expr("live_engagement_score(p, seconds, s, r)")
    assert_cases(spark, SCORE_INPUTS, live_score, LIVE_SCORE_CASES)
    assert spark.sql("SELECT engagement_score(50, 1200)").first()[0] == 62.0


def test_platforms_are_matched_exactly(spark):
    cases = [("ios", 1.1), ("android", 1.0), ("web", 0.9), ("iOS", 1.05), (None, 1.05)]
    assert_cases(spark, "platform string", platform_weight("platform"), cases)


def test_ties_round_away_from_zero_despite_floating_point_error(spark):
    cases = [
        (0.25, 0.3),
        (-0.25, -0.3),
        (0.35 - 1e-12, 0.4),
        (0.35 - 1e-7, 0.3),
        (None, None),
    ]
    assert_cases(
        spark, "x double", round_half_up(F.col("x"), 1), [*cases, (1e300, 1e300)]
    )


def test_clip_and_bucketize_handle_bounds_and_nulls(spark):
    assert_cases(
        spark, "x double", clip(F.col("x"), 0, 1), [(-1.0, 0), (7.0, 1), (None, None)]
    )
    size_bucket = bucketize("x", {"large": 10, "medium": 5}, "small")
    assert_cases(
        spark,
        "x int",
        size_bucket,
        [(10, "large"), (5, "medium"), (4, "small"), (None, "small")],
    )


def test_fingerprints_are_unique_for_distinct_inputs(spark):
    pairs = [
        ("a", "b"),
        ("ab", ""),
        ("ab", None),
        (None, "ab"),
        ("-", "ab"),
        ("a1:b", None),
    ]
    df = create_local_dataframe(spark, pairs * 2, "a string, b string")
    assert df.select(fingerprint("a", "b")).distinct().count() == len(pairs)


def test_slugs_and_holdout(spark):
    assert_cases(
        spark, "t string", title_slug("t"), [(" Échos  FM", "_échos__fm"), (None, None)]
    )
    assert_cases(
        spark, "h string", in_holdout("h"), [("000aff", True), ("000b00", False)]
    )


def test_utc_functions_ignore_session_time_zone(spark):
    late = at("2025-06-30 23:59:59.999999")
    early = at("1969-12-31 01:00")
    assert_cases(
        spark,
        "t timestamp",
        utc_date("t"),
        [(late, late.date()), (early, early.date())],
    )
    assert_cases(
        spark, "t timestamp", utc_hour("t"), [(late, 23), (early, 1), (None, None)]
    )
    assert_cases(
        spark, "d date", utc_midnight("d"), [(date(2025, 4, 1), at("2025-04-01"))]
    )


def test_word_count_splits_on_unicode_whitespace(spark):
    cases = [("", 0), ("  ", 0), ("a\u00a0b\tc\nd\u3000e", 5), (" 🎧 x.y ", 2)]
    assert_cases(spark, "t string", word_count(F.col("t")), cases)


def test_sentiment_matches_substrings_and_counts_each_term_once(spark):
    cases = [
        ("plain", 0.5),
        ("bestow best", 1.0),
        ("badge", 0.0),
        ("great great awful worst", 1 / 3),
    ]
    assert_cases(spark, "t string", lexicon_sentiment(F.col("t")), cases)


def test_bigrams_are_built_after_stop_word_removal(spark):
    terms = append_bigrams(tokenize(F.col("t"), ["the"]))
    cases = [
        ("X_ray, a THE 音森!", ["x_ray", "音森", "x_ray 音森"]),
        ("one", ["one"]),
        ("the", []),
    ]
    assert_cases(spark, "t string", terms, cases)
