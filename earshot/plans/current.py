"""Deduplication of feeds, episodes and events to their latest version.

The raw tables are logs with multiple records per key: feeds are polled repeatedly, episodes are
re-ingested and events are corrected. These functions select the current record for each key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.numeric import first_match
from earshot.operators.ranking import first_per_key

# Tie-break order when several sources report a feed with the same ingestion timestamp.
SOURCE_PRIORITY = ("rss", "spotify", "apple")


def get_latest_polls(polls: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest poll per feed and ``extra_keys``, breaking ties by source priority."""
    cases = (
        (F.col("source_type") == name, rank)
        for rank, name in enumerate(SOURCE_PRIORITY)
    )
    priority = first_match(cases, len(SOURCE_PRIORITY))
    order_by = [
        F.desc("ingestion_timestamp"),
        priority,
        F.asc_nulls_last("source_type"),
    ]
    return first_per_key(polls, ["feed_url", *extra_keys], order_by)


def get_latest_episodes(raw_episodes: DataFrame) -> DataFrame:
    """Return the latest record for each episode, dropping rows with a null ``episode_id``."""
    valid_episodes = raw_episodes.filter(F.col("episode_id").isNotNull())
    return first_per_key(
        valid_episodes, ["episode_id"], [F.desc("ingestion_timestamp")]
    )


def latest_events(events: DataFrame) -> DataFrame:
    """Return the most recently ingested version of each event.

    Ties are broken by the remaining columns in descending order, so rebuilds are deterministic.
    """
    tie_breakers = [
        name
        for name in events.columns
        if name not in ("event_id", "ingestion_timestamp")
    ]
    # Spark sorts on an 8-byte key prefix where it can. IDs share that prefix, so lead with a hash.
    keys = [F.xxhash64("event_id"), "event_id"]
    return first_per_key(
        events, keys, list(map(F.desc, ["ingestion_timestamp", *tie_breakers]))
    )
