"""Engagement scoring for listening events, on a scale of 0 to 100.

Episode progress determines the scoring band and base points. Long listens and rewinds add bonuses,
and skips incur a penalty. The formulas are SQL strings so that DataFrame code and the SQL
functions share one definition; their arguments are column names or SQL expressions.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from earshot.functions.numeric import HALF_TOLERANCE, first_match

LONG_LISTEN_SECONDS = 3600

# Score multiplier for each platform.
PLATFORM_WEIGHTS = {"ios": 1.1, "android": 1.0, "web": 0.9}
OTHER_PLATFORM_WEIGHT = 1.05


class ScoreBand(NamedTuple):
    from_percent: float
    points: float
    per_percent: float
    long_bonus: float
    per_rewind: float
    rewind_cap: float
    per_skip: float
    skip_cap: float

    def sql(self, percent: str, seconds: str, skips: str, rewinds: str) -> str:
        return (
            f"{self.points}D + {self.per_percent}D * ({percent})"
            f" + IF(({seconds}) > {LONG_LISTEN_SECONDS}, {self.long_bonus}D, 0D)"
            f" + least({self.per_rewind}D * coalesce({rewinds}, 0), {self.rewind_cap}D)"
            f" - least({self.per_skip}D * coalesce({skips}, 0), {self.skip_cap}D)"
        )


# Scoring bands, highest first. The live score has a steeper slope between 25 and 50 percent.
FINISHED = ScoreBand(80, 95, 0, 5, 2, 10, 3, 15)
PAST_HALF = ScoreBand(50, 32, 0.6, 3, 1.5, 8, 2, 10)
PAST_QUARTER = ScoreBand(25, 11, 0.8, 2, 1, 5, 1.5, 8)
PAST_QUARTER_LIVE = ScoreBand(25, 1, 1.2, 2, 1, 5, 1.5, 8)
JUST_STARTED = ScoreBand(0, 0, 1, 0, 1, 3, 1, 5)


def platform_weight(platform: str) -> Column:
    cases = (
        (F.col(platform) == name, weight) for name, weight in PLATFORM_WEIGHTS.items()
    )
    return first_match(cases, OTHER_PLATFORM_WEIGHT)


def engagement_score(
    percent: str, duration: str, weight: str = "1", skips: str = "0", rewinds: str = "0"
) -> Column:
    """Return the platform-weighted warehouse score to one decimal; null if ``percent`` is null."""
    return F.expr(_warehouse_score_sql(percent, duration, weight, skips, rewinds))


def live_engagement_score(
    percent: str, position: str, skips: str, rewinds: str
) -> Column:
    """Return the streaming score, using position as duration since the catalog is unavailable."""
    return F.expr(_live_score_sql(percent, position, skips, rewinds))


def register_sql_functions(spark: SparkSession) -> None:
    """Register both scores as SQL functions. Spark inlines them, so they add no overhead."""
    action_params = "skips INT DEFAULT 0, rewinds INT DEFAULT 0"
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION engagement_score"
        f"(progress DOUBLE, duration BIGINT, weight DOUBLE DEFAULT 1, {action_params}) RETURNS DOUBLE"
        f" RETURN {_warehouse_score_sql('progress', 'duration', 'weight', 'skips', 'rewinds')}"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION live_engagement_score"
        f"(progress DOUBLE, position_seconds BIGINT, {action_params}) RETURNS DOUBLE"
        f" RETURN {_live_score_sql('progress', 'position_seconds', 'skips', 'rewinds')}"
    )


def _band_case_sql(
    percent: str, bands: Sequence[tuple[ScoreBand, str]], default_sql: str
) -> str:
    cases = " ".join(
        f"WHEN ({percent}) >= {band.from_percent} THEN {sql}" for band, sql in bands
    )
    return f"CASE {cases} WHEN ({percent}) IS NOT NULL THEN {default_sql} END"


def _warehouse_score_sql(
    percent: str, duration: str, weight: str, skips: str, rewinds: str
) -> str:
    def weighted_sql(band: ScoreBand) -> str:
        points = band.sql(percent, duration, skips, rewinds)
        return f"greatest(0D, least(100D, ({points}) * coalesce({weight}, 1D)))"

    upper_bands = [
        (band, weighted_sql(band)) for band in (FINISHED, PAST_HALF, PAST_QUARTER)
    ]
    score = _band_case_sql(percent, upper_bands, weighted_sql(JUST_STARTED))
    return f"rint(({score} + {HALF_TOLERANCE}D) * 10) / 10"


def _live_score_sql(percent: str, position: str, skips: str, rewinds: str) -> str:
    inputs = (percent, position, skips, rewinds)
    bands = (FINISHED, PAST_HALF, PAST_QUARTER_LIVE)
    upper_bands = [(band, f"least(100D, {band.sql(*inputs)})") for band in bands]
    return _band_case_sql(
        percent, upper_bands, f"greatest(0D, {JUST_STARTED.sql(*inputs)})"
    )
