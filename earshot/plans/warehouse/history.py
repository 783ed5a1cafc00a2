"""Podcast history: an SCD Type 2 dimension and a per-run snapshot."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.defaults import BACKFILL_DATES
from earshot.functions.keys import fingerprint
from earshot.functions.numeric import fill_null
from earshot.functions.utc import utc_midnight
from earshot.operators.merge import next_versions
from earshot.plans.current import get_latest_polls
from earshot.plans.warehouse.backfill import first_visible_run_date
from earshot.plans.warehouse.dimensions import NEVER_EXPIRES
from earshot.plans.warehouse.staging import staged_podcasts
from earshot.session import materialize
from earshot.sources.raw import Source, read_table
from earshot.sources.tables import LoadId, Table, TableSpec
from earshot.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Scd2Table:
    """An SCD Type 2 podcast table.

    A change in a ``tracked`` column creates a new version; ``carried`` columns keep the value they
    had when the version opened. ``validity`` derives the surrogate key and validity columns.
    """

    name: str
    tracked: tuple[str, ...]
    carried: tuple[str, ...]
    validity: Callable[[], dict[str, Column]]

    @property
    def spec(self) -> TableSpec:
        return TableSpec(
            "gold", self.name, partition_by="closed_on", cluster_by=("podcast_id",)
        )

    def merge_run(self, table: Table, updates: DataFrame, run_date: date) -> None:
        """Merge one record per podcast into the target table. Each run is merged only once.

        The table is partitioned by the date a version closed, so a run reads and rewrites only
        the open versions, regardless of the size of the history.
        """
        open_versions = (
            table.read().filter(F.col("closed_on").isNull()) if table.exists() else None
        )
        versions = next_versions(
            open_versions, updates, "podcast_id", self.tracked, run_date
        )
        load_id = LoadId("run_date", run_date.toordinal())
        table.replace_days(versions.withColumns(self.validity()), {None}, load_id)

    def replay(
        self, warehouse: Warehouse, polls: DataFrame, run_dates: Sequence[date]
    ) -> DataFrame:
        """Merge the runs in date order and return the table.

        Polls processed by one run cannot affect the next, so the records for all runs are selected
        in a single pass.
        """
        staged = staged_podcasts(polls).withColumn(
            "run_date", first_visible_run_date(run_dates)
        )
        updates = materialize(
            get_latest_polls(staged, "run_date")
            .withColumnRenamed("ingestion_timestamp", "source_updated_at")
            .select("run_date", "podcast_id", *self.tracked, *self.carried),
            "records",
        )
        table = warehouse.table(self.spec)
        for day in sorted(run_dates):
            self.merge_run(
                table, updates.filter(F.col("run_date") == day).drop("run_date"), day
            )
        return table.read()


def _dimension_validity() -> dict[str, Column]:
    return {
        "podcast_key": fingerprint("podcast_id", "opened_on"),
        "effective_date": F.col("opened_on"),
        "expiry_date": fill_null("closed_on", NEVER_EXPIRES),
        "is_current": F.col("closed_on").isNull(),
    }


def _snapshot_validity() -> dict[str, Column]:
    return {
        "version_id": fingerprint("podcast_id", "opened_on"),
        "valid_from": utc_midnight("opened_on"),
        "valid_to": utc_midnight("closed_on"),
    }


DIMENSION_HISTORY = Scd2Table(
    name="dim_podcast_history",
    tracked=(
        "podcast_title",
        "podcast_description",
        "category",
        "author",
        "website_url",
        "explicit_flag",
    ),
    carried=("language", "total_episodes", "source_updated_at"),
    validity=_dimension_validity,
)

SNAPSHOT = Scd2Table(
    name="podcast_snapshot",
    tracked=("podcast_title", "category", "author", "total_episodes", "explicit_flag"),
    carried=("feed_url",),
    validity=_snapshot_validity,
)


def dim_podcast_history(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str | None = None,
    *,
    run_dates: Sequence[date] = BACKFILL_DATES,
) -> DataFrame:
    """Maintain the SCD Type 2 podcast dimension, with one merge per run date."""
    polls = read_table(spark, source, "rss_feeds")
    return DIMENSION_HISTORY.replay(
        Warehouse(spark, warehouse_dir), polls, run_dates
    ).select(
        "podcast_key",
        "podcast_id",
        "podcast_title",
        "podcast_description",
        "category",
        "language",
        "author",
        "website_url",
        "explicit_flag",
        "total_episodes",
        "effective_date",
        "expiry_date",
        "is_current",
        "source_updated_at",
    )


def podcast_snapshot(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str | None = None,
    *,
    run_dates: Sequence[date] = BACKFILL_DATES,
) -> DataFrame:
    """Snapshot podcast attributes for each run, recording each version's validity period."""
    polls = read_table(spark, source, "rss_feeds")
    return SNAPSHOT.replay(Warehouse(spark, warehouse_dir), polls, run_dates).select(
        "version_id",
        "podcast_id",
        "feed_url",
        *SNAPSHOT.tracked,
        "valid_from",
        "valid_to",
    )
