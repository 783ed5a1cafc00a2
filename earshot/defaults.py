"""Default dates for jobs.

To keep runs reproducible, no result depends on the wall clock: every job that needs the current
time takes an ``as_of`` argument. A scheduler passes its own run time.
"""

from datetime import UTC, date, datetime

AS_OF = datetime(2025, 7, 1, tzinfo=UTC)
RUN_DATE = AS_OF.date()

# Rows loaded before this date are excluded from the silver and gold models.
START_DATE = date(2020, 1, 1)

# Monthly run dates replayed when backfilling the incremental tables.
BACKFILL_DATES = (date(2025, 4, 1), date(2025, 5, 1), date(2025, 6, 1), RUN_DATE)
