"""Silver views: raw rows cleaned, typed and keyed, but not yet deduplicated."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.defaults import AS_OF, START_DATE
from earshot.functions.keys import fingerprint
from earshot.functions.numeric import first_match, fill_null, round_half_up
from earshot.functions.text import extract_first_group, has_text
from earshot.functions.utc import timestamp_literal
from earshot.sources.raw import Source, read_table
from earshot.sources.warehouse import Warehouse

# Maps a description length threshold (in characters, exclusive) to its richness score.
RICHNESS_BY_LENGTH = {100: 3, 50: 2, 0: 1}

CONTENT_COLUMNS = ("podcast_title", "podcast_description", "category", "author")
AUDIT_COLUMNS = ("processed_at", "processed_by")

STAGED_EVENT_COLUMNS = (
    "event_id",
    "user_id",
    "episode_id",
    "episode_key",
    "session_id",
    "event_type",
    "event_timestamp",
    "position_seconds",
    "completion_percentage",
    "completion_fraction",
    "platform",
    "device_type",
    "location_country",
    "ingestion_timestamp",
)


def _loaded_since(start_date: date) -> Column:
    return F.col("ingestion_timestamp") >= timestamp_literal(start_date)


def _extract_xml_tag(tag: str, pattern: str = "[^<]+") -> Column:
    """Extract the first matching tag's text. Uses a regex because the stored XML is truncated."""
    return extract_first_group("raw_content", f"<{tag}>({pattern})</{tag}>")


def staged_podcasts(
    polls: DataFrame, start_date: date = START_DATE, as_of: date | datetime = AS_OF
) -> DataFrame:
    """Filter to polls with a title and URL, and extract podcast attributes from their XML."""
    description = F.trim("description")
    richness = (
        (F.length(description) > n, score) for n, score in RICHNESS_BY_LENGTH.items()
    )
    valid_polls = polls.filter(
        _loaded_since(start_date) & has_text("title") & has_text("feed_url")
    )
    return valid_polls.select(
        F.md5("feed_url").alias("podcast_id"),
        "feed_url",
        F.trim("title").alias("podcast_title"),
        description.alias("podcast_description"),
        fill_null(_extract_xml_tag("language"), "en").alias("language"),
        fill_null(_extract_xml_tag("category"), "General").alias("category"),
        F.coalesce(
            _extract_xml_tag("itunes:author"),
            _extract_xml_tag("author"),
            F.lit("Unknown"),
        ).alias("author"),
        _extract_xml_tag("link").alias("website_url"),
        F.coalesce(
            extract_first_group("raw_content", '<itunes:image href="([^"]+)"'),
            extract_first_group("raw_content", "<image><url>([^<]+)</url></image>"),
        ).alias("image_url"),
        fill_null(_extract_xml_tag("itunes:explicit").isin("true", "yes"), False).alias(
            "explicit_flag"
        ),
        _extract_xml_tag("itunes:episode", "[0-9]+")
        .try_cast("bigint")
        .alias("total_episodes"),
        "published_date",
        "ingestion_timestamp",
        "source_type",
        first_match(richness, 0).alias("content_richness_score"),
    ).withColumns(
        {
            "content_hash": fingerprint(*CONTENT_COLUMNS),
            "processed_at": timestamp_literal(as_of),
            "processed_by": F.lit("stage_podcasts"),
        }
    )


def staged_episodes(sightings: DataFrame, start_date: date = START_DATE) -> DataFrame:
    """Filter to raw episode records with an ID and title, and add episode and podcast keys."""
    is_valid = (
        _loaded_since(start_date) & F.col("episode_id").isNotNull() & has_text("title")
    )
    return sightings.filter(is_valid).select(
        F.md5("episode_id").alias("episode_key"),
        "episode_id",
        F.md5("feed_url").alias("podcast_id"),
        "feed_url",
        F.trim("title").alias("episode_title"),
        F.trim("description").alias("episode_description"),
        "duration_seconds",
        round_half_up(F.col("duration_seconds") / 60, 1).alias("duration_minutes"),
        "episode_number",
        "published_date",
        "audio_url",
        "ingestion_timestamp",
        "source_type",
    )


def stage_events(events: DataFrame, start_date: date = START_DATE) -> DataFrame:
    """Append the episode key and completion fraction to events loaded since ``start_date``."""
    return events.filter(_loaded_since(start_date)).withColumns(
        {
            "episode_key": F.md5("episode_id"),
            "completion_fraction": F.col("completion_percentage") / 100,
        }
    )


def stage_podcasts(
    spark: SparkSession,
    source: Source,
    *,
    start_date: date = START_DATE,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Clean feed polls and extract podcast attributes from their XML.

    The ``silver_stage_podcasts`` view also includes the processing time and model name.
    """
    staged = staged_podcasts(read_table(spark, source, "rss_feeds"), start_date, as_of)
    return (
        Warehouse(spark)
        .publish_view("silver", "stage_podcasts", staged)
        .drop(*AUDIT_COLUMNS)
    )


def stage_episodes(
    spark: SparkSession, source: Source, *, start_date: date = START_DATE
) -> DataFrame:
    """Clean raw episode records, add keys and publish the ``silver_stage_episodes`` view."""
    staged = staged_episodes(read_table(spark, source, "rss_episodes"), start_date)
    return Warehouse(spark).publish_view("silver", "stage_episodes", staged)


def stage_listening_events(
    spark: SparkSession, source: Source, *, start_date: date = START_DATE
) -> DataFrame:
    """Add the episode key and completion fraction to listening events.

    The ``silver_stage_listening_events`` view also keeps the other raw columns for the fact table.
    """
    staged = stage_events(read_table(spark, source, "listening_events"), start_date)
    view = Warehouse(spark).publish_view("silver", "stage_listening_events", staged)
    return view.select(*STAGED_EVENT_COLUMNS)
