"""Run the steps of a multi-step job and record their results."""

import logging
import time
import uuid
from collections.abc import Callable, Iterable
from datetime import UTC, date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from earshot.functions.utc import timestamp_literal
from earshot.session import create_local_dataframe
from earshot.sources.tables import TableSpec
from earshot.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

RUN_RESULTS = TableSpec("artifacts", "run_results")
RUN_RESULTS_SCHEMA = """
    run_id string, job string, run_timestamp timestamp, model_name string, status string,
    seconds double, row_count bigint, error string
"""

SUCCESS = "success"
ERROR = "error"
SKIPPED = "skipped"


class StepResult(NamedTuple):
    name: str
    status: str
    seconds: float = 0.0
    row_count: int | None = None
    error: str | None = None


def with_load_time(df: DataFrame, run_date: date) -> DataFrame:
    """Add the ``loaded_at`` audit column to a gold model, recording which run wrote each row."""
    return df.withColumn("loaded_at", timestamp_literal(run_date))


def run_step(name: str, action: Callable[[], DataFrame]) -> StepResult:
    """Run a step and count the rows it published. A failure is reported instead of raised."""
    start_time = time.monotonic()
    try:
        row_count = action().count()
    except Exception as error:
        logger.exception("step %s failed", name)
        message = f"{type(error).__name__}: {error}"
        return StepResult(name, ERROR, time.monotonic() - start_time, error=message)
    logger.info("step %s published %d rows", name, row_count)
    return StepResult(name, SUCCESS, time.monotonic() - start_time, row_count)


def record_run(
    warehouse: Warehouse, job_name: str, results: Iterable[StepResult]
) -> None:
    """Append one row for each step to the run results table."""
    run_metadata = (uuid.uuid4().hex, job_name, datetime.now(UTC))
    df = create_local_dataframe(
        warehouse.spark,
        [(*run_metadata, *result) for result in results],
        RUN_RESULTS_SCHEMA,
    )
    warehouse.table(RUN_RESULTS).append(df.coalesce(1))
