"""The listening fact table: deduplicated events, joined to episodes and scored for engagement."""

from collections.abc import Sequence
from contextlib import nullcontext
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.defaults import BACKFILL_DATES, RUN_DATE
from earshot.functions.engagement import (
    engagement_score,
    platform_weight,
    register_sql_functions,
)
from earshot.functions.numeric import fill_null
from earshot.functions.utc import utc_date
from earshot.operators.joins import lookup
from earshot.operators.merge import above_mark, high_water_mark, upsert
from earshot.operators.ranking import deduplicate_mostly_unique
from earshot.plans.current import latest_events
from earshot.plans.runs import with_load_time
from earshot.plans.warehouse.backfill import iter_run_snapshots
from earshot.plans.warehouse.dimensions import read_unenriched_episodes
from earshot.plans.warehouse.staging import stage_events
from earshot.session import persisted_on_disk, materialize
from earshot.sources.raw import Source, has_prebuilt_table, read_table
from earshot.sources.tables import LoadId, Table, TableSpec
from earshot.sources.warehouse import Warehouse

# Use zstd: IDs make up most of the table's size and compress poorly with the default codec.
FACT = TableSpec(
    "gold", "fct_listening_events", "event_date", ("podcast_id", "episode_id"), "zstd"
)

FACT_COLUMNS = (
    "event_id",
    "user_id",
    "session_id",
    "episode_id",
    "episode_key",
    "podcast_id",
    "event_type",
    "event_timestamp",
    "position_seconds",
    "completion_percentage",
    "completion_fraction",
    "platform",
    "device_type",
    "location_country",
    "episode_duration_seconds",
    "platform_weight",
    "engagement_score",
    "ingestion_timestamp",
)

# Also stored in the fact table so that tenant reports do not have to read the raw events.
REPORTING_COLUMNS = ("tenant_id", "listening_duration_minutes")

# Schema evolution: added column -> date of the first run that writes it.
ADDED_COLUMNS = {"skip_count": date(2025, 6, 1)}

# Flag column that is true for events ingested from the live stream.
IS_LIVE = "is_live"

# Key under which the fact table records the latest ingestion timestamp it has loaded.
HIGH_WATER_MARK = "ingestion_timestamp"

EPISODE_COLUMNS = ("episode_id", "episode_key", "podcast_id", "duration_seconds")

# Columns a load needs to find duplicates, skewed episodes, updated rows and the high-water mark.
KEY_COLUMNS = ("event_id", "episode_id", "ingestion_timestamp")

# Staged columns that are dropped early to reduce shuffle size.
DERIVED_COLUMNS = ("episode_key", "completion_fraction")


def build_listening_fact(staged: DataFrame, episodes: DataFrame) -> DataFrame:
    """Build fact rows with all columns from the latest version of each event.

    ``episode_key`` and ``podcast_id`` come from the episode dimension rather than the player's
    event, so they are null for unmatched episodes.
    """
    return _join_episodes_and_score(
        latest_events(staged.drop(*DERIVED_COLUMNS)), episodes, staged
    )


def _join_episodes_and_score(
    deduplicated: DataFrame, episodes: DataFrame, staged: DataFrame
) -> DataFrame:
    events = deduplicated.drop("podcast_id")
    episode_lookup = episodes.select(*EPISODE_COLUMNS)
    joined = lookup(
        events, episode_lookup, ["episode_id"], spread_by=["event_id"], traffic=staged
    )
    joined = joined.withColumns(
        {
            "completion_fraction": F.col("completion_percentage") / 100,
            "episode_duration_seconds": fill_null("duration_seconds", 0),
            "platform_weight": platform_weight("platform"),
        }
    )
    score = engagement_score(
        "completion_percentage", "episode_duration_seconds", "platform_weight"
    )
    return joined.drop("duration_seconds").withColumn("engagement_score", score)


def read_episode_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Read the episode dimension columns that the fact table needs."""
    return read_unenriched_episodes(spark, source).select(*EPISODE_COLUMNS)


def derive_fact(
    spark: SparkSession, source: Source, episodes: DataFrame | None = None
) -> DataFrame:
    staged = stage_events(read_table(spark, source, "listening_events"))
    return build_listening_fact(staged, episodes or read_episode_keys(spark, source))


def read_fact(
    spark: SparkSession, source: Source, episodes: DataFrame | None = None
) -> DataFrame:
    """Read the prebuilt fact table if available, or derive it from the raw tables."""
    if has_prebuilt_table(source, FACT.name):
        return read_table(spark, source, FACT.name)
    return derive_fact(spark, source, episodes)


def to_storage_schema(fact: DataFrame, run_date: date) -> DataFrame:
    added_columns = (
        name for name, added_on in ADDED_COLUMNS.items() if added_on <= run_date
    )
    event_date = utc_date("event_timestamp").alias("event_date")
    return with_load_time(
        fact.select(*FACT_COLUMNS, *REPORTING_COLUMNS, *added_columns, event_date),
        run_date,
    )


def prepare_fact_rows(
    staged: DataFrame,
    episodes: DataFrame,
    run_date: date,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Build fact rows in the storage schema. Deduplication shuffles only duplicated events.

    Pass ``keys`` to reuse an existing projection of ``staged`` onto ``KEY_COLUMNS``.
    """
    deduplicated = deduplicate_mostly_unique(
        staged.drop(*DERIVED_COLUMNS), "event_id", latest_events, keys
    )
    return to_storage_schema(
        _join_episodes_and_score(deduplicated, episodes, keys or staged), run_date
    )


def load_all_events(
    fact: Table, staged: DataFrame, episodes: DataFrame, run_date: date
) -> None:
    """Fully refresh the fact table, which also joins earlier events to late-arriving episodes."""
    fact.replace(prepare_fact_rows(staged, episodes, run_date))


def load_new_events(
    fact: Table, staged: DataFrame, episodes: DataFrame, run_date: date
) -> None:
    """Incrementally upsert the events ingested after the fact table's high-water mark."""
    previous_mark = _get_high_water_mark(fact)
    new_events = above_mark(staged, "ingestion_timestamp", previous_mark)
    keys = new_events.select(*KEY_COLUMNS)
    # Persist the new keys to avoid rescanning the full history on each use. An initial load
    # reads all of it anyway, so persisting would cost more than it saves.
    with nullcontext() if previous_mark is None else persisted_on_disk(keys):
        updates = prepare_fact_rows(new_events, episodes, run_date, keys)
        if (new_mark := high_water_mark(keys, "ingestion_timestamp")) is None:
            fact.ensure(updates.schema)
        else:
            upsert(
                fact,
                updates,
                keys.select("event_id"),
                LoadId(HIGH_WATER_MARK, new_mark),
            )


def _get_high_water_mark(fact: Table) -> int | None:
    """Return the fact table's high-water mark, or None if it has none.

    The mark is committed with the data, so only the first run after a full refresh scans the table.
    """
    mark = fact.position(HIGH_WATER_MARK)
    if mark is not None or not fact.exists():
        return mark
    fact_df = fact.read()
    batch_events = (
        fact_df.filter(F.col(IS_LIVE).isNull())
        if IS_LIVE in fact_df.columns
        else fact_df
    )
    return high_water_mark(batch_events, "ingestion_timestamp")


def fct_listening_events(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Fully refresh the listening fact table, partitioned by event date with a load timestamp."""
    warehouse = Warehouse(spark, warehouse_dir)
    staged = stage_events(read_table(spark, source, "listening_events"))
    load_all_events(
        warehouse.table(FACT), staged, read_episode_keys(spark, source), run_date
    )
    return warehouse.register(FACT).select(*FACT_COLUMNS)


def fct_events_incremental(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str | None = None,
    *,
    run_dates: Sequence[date] = BACKFILL_DATES,
) -> DataFrame:
    """Update the listening fact table by upserting only newly ingested events.

    Pass one run date for a regular run, or several for a backfill. Returns each event with the
    date of the run that last wrote it.
    """
    fact = Warehouse(spark, warehouse_dir).table(FACT)
    staged = stage_events(read_table(spark, source, "listening_events"))
    episodes = materialize(read_episode_keys(spark, source), "episodes")
    for run_date, events in iter_run_snapshots(staged, run_dates):
        load_new_events(fact, events, episodes, run_date)
    fact_df = fact.read()
    return fact_df.select(
        "event_id",
        "user_id",
        "episode_id",
        "podcast_id",
        "event_timestamp",
        "completion_percentage",
        "engagement_score",
        "ingestion_timestamp",
        *(name for name in ADDED_COLUMNS if name in fact_df.columns),
        utc_date("loaded_at").alias("loaded_on"),
    )


def engagement_score_with_actions(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each event's engagement score, including the skip penalty and rewind bonus.

    Also registers the formula in the session as the SQL function ``engagement_score(...)``.
    """
    register_sql_functions(spark)
    score = engagement_score(
        "completion_percentage",
        "episode_duration_seconds",
        "platform_weight",
        skips="skip_count",
        rewinds="rewind_count",
    )
    return derive_fact(spark, source).select(
        "event_id",
        "episode_duration_seconds",
        "platform_weight",
        score.alias("engagement_score"),
    )
