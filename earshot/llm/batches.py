"""Apply vectorized functions to text columns in size-limited Arrow batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

MAX_SLICE_BYTES = 1 << 20
MAX_SLICE_ROWS = 4096

# By default, Arrow batches can reach 64 MB, and both the JVM and Python keep buffers of that size.
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def iter_slices(
    texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES, max_rows: int = MAX_SLICE_ROWS
) -> Iterator[pa.Array]:
    """Yield consecutive slices of ``texts``. An oversized text is kept whole in its own slice."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        byte_offset = cumulative_bytes[start - 1] if start else 0
        end_by_size = int(
            np.searchsorted(cumulative_bytes, byte_offset + max_bytes, "right")
        )
        end = min(max(end_by_size, start + 1), start + max_rows)
        yield texts[start:end]
        start = end


def map_texts(
    text: Column,
    func: Callable[[pa.Array], pa.Array | list],
    result_type: pa.DataType,
    max_bytes: int = MAX_SLICE_BYTES,
    max_rows: int = MAX_SLICE_ROWS,
) -> Column:
    """Apply ``func`` as an Arrow UDF. It receives valid UTF-8 and must return one value per text.

    Also sets the session's Arrow batch size limit if none is configured.
    """
    conf = SparkSession.active().conf
    conf.set(BATCH_LIMIT, conf.get(BATCH_LIMIT, None) or BATCH_BYTES)

    @F.arrow_udf(from_arrow_type(result_type))
    def map_batch(texts: pa.Array) -> pa.Array:
        results = [func(chunk) for chunk in iter_slices(texts, max_bytes, max_rows)]
        arrays = [
            pa.array(item, result_type) if type(item) is list else item
            for item in results
        ]
        return pa.chunked_array(arrays, result_type).combine_chunks()

    return map_batch(F.make_valid_utf8(text.cast("string")))


def to_blobs(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode each segment as one binary value to avoid per-element shuffle overhead."""
    byte_offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def from_blobs(blobs: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode the blobs into one flat array of ``dtype``."""
    blob_list = pa.ListArray.from_arrays(
        [0, len(blobs)], blobs.cast(pa.binary()).combine_chunks()
    )
    return np.frombuffer(pc.binary_join(blob_list, b"")[0].as_buffer(), dtype)
