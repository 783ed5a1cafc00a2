"""Live event transformations that work on both streaming and batch DataFrames."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.engagement import live_engagement_score
from earshot.functions.numeric import fill_null
from earshot.functions.utc import utc_date, utc_hour
from earshot.sources.messages import decode_messages

WINDOW = "5 minutes"
WINDOW_LENGTH = timedelta(minutes=5)
ALLOWED_LATENESS = timedelta(minutes=10)

IDENTIFYING_FIELDS = ("event_id", "user_id", "episode_id", "event_timestamp")

# HLL sketches with 2^14 buckets have under 1% error, and are exact and compact for small groups.
HLL_LG_CONFIG_K = 14

COUNTED_EVENT_TYPES = {
    "completion_count": "complete",
    "skip_count": "skip",
    "download_count": "download",
}


def format_interval(duration: timedelta) -> str:
    return f"{duration.total_seconds():.0f} seconds"


def enrich_events(messages: DataFrame) -> DataFrame:
    """Decode messages and add date, hour, flag and score columns. Invalid messages are kept."""
    is_valid = F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in IDENTIFYING_FIELDS)
    )
    return decode_messages(messages).withColumns(
        {
            "event_date": utc_date("event_timestamp"),
            "event_hour": utc_hour("event_timestamp"),
            "is_valid_event": is_valid,
            "is_session_start": fill_null(F.col("event_type") == "play", False),
            "is_session_end": fill_null(
                F.col("event_type").isin("complete", "skip"), False
            ),
            "engagement_score": live_engagement_score(
                "completion_percentage",
                "position_seconds",
                "skip_count",
                "rewind_count",
            ),
        }
    )


def get_valid_events(messages: DataFrame) -> DataFrame:
    return enrich_events(messages).filter("is_valid_event")


def window_metrics(events: DataFrame) -> DataFrame:
    """Compute metrics per five-minute window, episode and platform.

    Streaming input accepts late events up to the watermark and uses approximate distinct counts to
    keep state small for hot episodes. Batch input includes all events and uses exact counts.
    """
    count_distinct = (
        _estimate_distinct_count if events.isStreaming else F.count_distinct
    )
    return (
        events.withWatermark("event_timestamp", format_interval(ALLOWED_LATENESS))
        .groupBy(F.window("event_timestamp", WINDOW), "episode_id", "platform")
        .agg(
            F.count("*").alias("total_events"),
            count_distinct("user_id").alias("unique_listeners"),
            count_distinct("session_id").alias("unique_sessions"),
            F.avg("completion_percentage").alias("avg_completion_rate"),
            F.avg("engagement_score").alias("avg_engagement_score"),
            *(
                F.count_if(F.col("event_type") == event_type).alias(name)
                for name, event_type in COUNTED_EVENT_TYPES.items()
            ),
        )
        .transform(with_window_bounds)
    )


def with_window_bounds(rows: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with leading ``window_start`` and ``window_end`` columns."""
    bounds = (
        F.col(f"window.{bound}").alias(f"window_{bound}") for bound in ("start", "end")
    )
    return rows.select(*bounds, "*").drop("window")


def _estimate_distinct_count(column: str) -> Column:
    # Hash first: the HLL sketch ignores empty strings, which must count as a distinct value.
    hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, HLL_LG_CONFIG_K))
