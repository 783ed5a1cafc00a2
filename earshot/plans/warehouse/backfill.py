"""Backfill incremental jobs by replaying past runs."""

from collections.abc import Iterator, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.utc import timestamp_literal


def loaded_before(df: DataFrame, cutoff: date | datetime) -> DataFrame:
    """Return the rows ingested before ``cutoff``."""
    return df.filter(F.col("ingestion_timestamp") < timestamp_literal(cutoff))


def iter_run_snapshots(
    df: DataFrame, run_dates: Sequence[date]
) -> Iterator[tuple[date, DataFrame]]:
    """Yield each run date with the rows ingested before it.

    The latest run is treated as the current one and includes all rows.
    """
    *past_dates, latest_date = sorted(run_dates)
    for run_date in past_dates:
        yield run_date, loaded_before(df, run_date)
    yield latest_date, df


def first_visible_run_date(run_dates: Sequence[date]) -> Column:
    """Return the date of the first run whose snapshot includes the row."""
    *past_dates, latest_date = sorted(run_dates)
    candidates = (
        F.when(F.col("ingestion_timestamp") < timestamp_literal(day), day)
        for day in past_dates
    )
    return F.coalesce(*candidates, F.lit(latest_date))
