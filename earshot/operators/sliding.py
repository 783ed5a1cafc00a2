"""Per-key sliding window operators: burst detection and rate limiting.

Both bucket time into window-length periods, which bounds the data a task processes for a hot key.
"""

from collections import deque
from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.numeric import fill_null
from earshot.operators.joins import lookup, with_size_stats
from earshot.operators.ranking import top_n_per_key
from earshot.operators.reshape import union_by_name

REQUEST_COLUMNS = ("client", "micros", "id")


def _to_micros(window: timedelta) -> int:
    if window <= timedelta(0):
        raise ValueError("the window must be longer than zero")
    return window // timedelta(microseconds=1)


def _period_start(window_micros: int) -> Column:
    return F.col("micros") - F.pmod("micros", F.lit(window_micros))


def find_first_bursts(
    df: DataFrame, key: str, time_column: str, threshold: int, window: timedelta
) -> DataFrame:
    """Find each key's earliest timestamp with at least ``threshold`` rows in the trailing window.

    Returns the key, ``reached_at`` and ``rows_in_window``. The window start is exclusive.

    No period reaches ``threshold`` rows before the first burst, so only the first ``threshold``
    distinct timestamps of each period are passed to the window function.
    """
    window_micros = _to_micros(window)
    counts = df.groupBy(key, F.unix_micros(time_column).alias("micros")).count()
    candidates = top_n_per_key(
        counts, [key, _period_start(window_micros)], ["micros"], threshold
    )
    trailing_window = (
        Window.partitionBy(key).orderBy("micros").rangeBetween(1 - window_micros, 0)
    )
    return (
        candidates.withColumn("in_window", F.sum("count").over(trailing_window))
        .filter(F.col("in_window") >= threshold)
        .groupBy(key)
        .agg(
            F.timestamp_micros(F.min("micros")).alias("reached_at"),
            F.min_by("in_window", "micros").alias("rows_in_window"),
        )
    )


def replay_rate_limit(requests: DataFrame, limit: int, window: timedelta) -> DataFrame:
    """Replay requests (``client``, ``micros``, ``id``) through a sliding window rate limiter.

    Returns each distinct request with ``accepted_in_window``, the number of the client's earlier
    requests accepted in the trailing window. A request is accepted if that is below ``limit``.

    Rejected requests do not count toward the limit, so a decision can depend on earlier ones, but
    only in saturated intervals, where a client could exceed the limit. Each such interval is
    scanned independently, skipping from one accepted request to the next; all other requests are
    accepted. A window function then counts accepted requests, at most ``limit`` per client window.
    """
    window_micros = _to_micros(window)
    requests = requests.select(
        *REQUEST_COLUMNS, _period_start(window_micros).alias("period")
    )
    intervals = with_size_stats(
        find_saturated_intervals(requests, limit, window_micros)
    )
    saturated = lookup(requests, intervals, ["client", "period"], "inner")
    unsaturated = lookup(requests, intervals, ["client", "period"], "left_anti").select(
        *REQUEST_COLUMNS
    )
    accepted_flags = _select_accepted_requests(
        _batch_requests(saturated), limit, window_micros
    ).withColumn("won", F.lit(True))
    decisions = (
        union_by_name([saturated, accepted_flags])
        .groupBy(*REQUEST_COLUMNS)
        .agg(F.count("won").alias("won"))
    )
    saturated_accepted, rejected = (
        decisions.filter(F.col("won") == n).drop("won") for n in (1, 0)
    )

    client_window = Window.partitionBy("client")
    preceding_count = F.count("*").over(
        client_window.orderBy("micros").rangeBetween(1 - window_micros, -1)
    )
    tie_offset = (
        F.row_number().over(Window.partitionBy("client", "micros").orderBy("id")) - 1
    )
    accepted = (
        unsaturated.unionByName(saturated_accepted).repartition("client").distinct()
    )
    accepted_with_counts = accepted.withColumn(
        "accepted_in_window", (preceding_count + tie_offset).cast("int")
    )
    return accepted_with_counts.unionByName(
        rejected.withColumn("accepted_in_window", F.lit(limit))
    )


def find_saturated_intervals(
    requests: DataFrame, limit: int, window_micros: int
) -> DataFrame:
    """Return the periods of intervals that may contain rejections; ``stretch`` is the interval ID.

    If a period and the previous one total at most ``limit`` requests, all requests in the period
    are accepted. Earlier state is then irrelevant, so a new interval starts at each such period
    and after each empty period.
    """
    period_window = Window.partitionBy("client").orderBy("period")
    previous_count = F.sum("count").over(period_window.rangeBetween(-window_micros, -1))
    is_interval_start = F.col("is_calm") | F.col("before").isNull()
    return (
        requests.groupBy("client", "period")
        .count()
        .withColumn("before", previous_count)
        .withColumn("is_calm", fill_null("before", 0) + F.col("count") <= limit)
        .withColumn("stretch", F.count_if(is_interval_start).over(period_window))
        .withColumn(
            "is_calm", F.min("is_calm").over(Window.partitionBy("client", "stretch"))
        )
        .filter("NOT is_calm")
        .select("client", "period", "stretch")
    )


def _batch_requests(requests: DataFrame) -> DataFrame:
    """Pack each interval's requests into sorted arrays. Range partitioning distributes the sort."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            keys = batch.select(["client", "stretch"])
            key_changed = pc.or_(
                *(pc.not_equal(key[1:], key[:-1]) for key in keys.columns)
            )
            offsets = np.flatnonzero(
                np.r_[True, key_changed.to_numpy(zero_copy_only=False), True]
            )
            packed_batch = batch.take(offsets[:-1])
            for name in ("micros", "id"):
                list_array = pa.ListArray.from_arrays(offsets, batch[name])
                packed_batch = packed_batch.append_column(f"all_{name}", list_array)
            yield packed_batch

    sort_keys = ["client", "stretch", "micros", "id"]
    partitioned = requests.select(*sort_keys).repartitionByRange(*sort_keys).distinct()
    return partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        pack_batches,
        "client string, stretch long, micros long, id long, "
        "all_micros array<long>, all_id array<long>",
    )


def _select_accepted_requests(
    request_batches: DataFrame, limit: int, window_micros: int
) -> DataFrame:
    """Return accepted requests, using binary search to skip ahead when the window is full.

    Intervals are streamed in batches, keeping only the last ``limit`` accepted timestamps as state.
    """

    def apply_rate_limit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_interval = None
        accepted_times = deque(maxlen=limit)
        for batch in batches:
            micros, ids = (batch[name].flatten() for name in ("all_micros", "all_id"))
            times = micros.to_numpy()
            accepted_indices = []
            pos = 0
            end_offsets = np.cumsum(
                pc.list_value_length(batch["all_id"]).to_numpy()
            ).tolist()
            for interval, end in zip(
                batch.select(["client", "stretch"]).to_pylist(), end_offsets
            ):
                if interval != current_interval:
                    current_interval = interval
                    accepted_times.clear()
                while limit and pos < end:
                    if (
                        len(accepted_times) == limit
                        and times[pos] < accepted_times[0] + window_micros
                    ):
                        pos += int(
                            times[pos:end].searchsorted(
                                accepted_times[0] + window_micros
                            )
                        )
                    else:
                        accepted_times.append(times[pos])
                        accepted_indices.append(pos)
                        pos += 1
            accepted_indices = np.array(accepted_indices, np.int64)
            clients = batch["client"].take(
                np.searchsorted(end_offsets, accepted_indices, "right")
            )
            yield pa.record_batch(
                [clients, micros.take(accepted_indices), ids.take(accepted_indices)],
                list(REQUEST_COLUMNS),
            )

    sorted_batches = request_batches.repartition(
        "client", "stretch"
    ).sortWithinPartitions(request_batches.columns[:4])
    return sorted_batches.mapInArrow(
        apply_rate_limit, "client string, micros long, id long"
    )
