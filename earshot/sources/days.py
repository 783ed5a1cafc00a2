"""Directory name parsing and filters for date partitions."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column

NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

Days = Collection[date | None]


def is_in_days(date_col: Column, days: Days) -> Column:
    """Check whether ``date_col`` is in ``days``, which may include null. Never returns null."""
    is_match = date_col.isin([day for day in days if day is not None])
    return (
        date_col.isNull() | is_match
        if None in days
        else date_col.isNotNull() & is_match
    )


def parse_partition_date(dir_name: str) -> date | None:
    """Parse the date from a partition directory name such as ``event_date=2025-06-30``."""
    value = dir_name.partition("=")[2]
    return None if value in ("", NULL_PARTITION_VALUE) else date.fromisoformat(value)
