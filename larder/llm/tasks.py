"""Helpers for running NumPy and Arrow code on size-bounded slices inside Spark tasks."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from larder.scale.workspace import ship_package

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays use tens of times as much memory as the input text.
SLICE_BYTES = 3 << 20
# Shorter texts count as this many bytes, which also caps the number of rows per slice.
_MIN_ROW_BYTES = 1 << 10
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that needs this package on the executors."""

    def process_partition(batches: Batches) -> Batches:
        yield from function(batches)
        _release_memory()

    _prepare_session(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def apply_arrow_udf(
    df: DataFrame,
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: Column | str,
) -> Column:
    """Apply ``function`` as an Arrow UDF to one column of ``df``, returning a column of ``return_type``."""

    def process_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(function, batches)
        _release_memory()

    _prepare_session(df.sparkSession)
    return arrow_udf(process_partition, return_type)(column)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package to executors and set the Arrow batch size to ``SLICE_BYTES`` unless already configured."""
    ship_package(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, SLICE_BYTES)


def _release_memory() -> None:
    """Release freed memory to the OS. Spark keeps idle workers alive, and each would retain its peak allocation."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def sanitize_utf8(column_name: str) -> Column:
    """Replace invalid UTF-8 bytes in a text column with U+FFFD, since Spark accepts them but Arrow does not."""
    return make_valid_utf8(col(column_name).cast("string")).alias(column_name)


def apply_text_udf(
    df: DataFrame,
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    text_column: str = "text",
) -> Column:
    """Run :func:`apply_arrow_udf` on a text column in bounded slices, with nulls replaced by empty strings."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(text_slice) for _, text_slice in iter_text_slices(texts)]
        )

    return apply_arrow_udf(df, apply_to_slices, return_type, sanitize_utf8(text_column))


def iter_text_slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Yield (row offset, slice) pairs of about ``SLICE_BYTES``. Texts are never split; nulls become empty strings."""
    texts = texts.cast(pa.string()).fill_null("")
    row_bytes = np.maximum(pc.binary_length(texts).to_numpy(), _MIN_ROW_BYTES)
    offsets = lengths_to_offsets(row_bytes)
    starts = run_starts(
        offsets[:-1] * max(round(offsets[-1] / SLICE_BYTES), 1) // offsets[-1]
    ).tolist()
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield start, texts[start:end]


def slice_batches_by_text(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Split batches with :func:`iter_text_slices` on the ``text`` column, yielding each slice's rows and texts."""
    for batch in batches:
        for start, texts in iter_text_slices(batch["text"]):
            yield batch.slice(start, len(texts)), texts


def rebatch(batch_size: int, batches: Iterable[pa.RecordBatch]) -> Batches:
    """Regroup rows into batches of exactly ``batch_size``. The last batch may be smaller."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        while buffered_rows + len(batch) >= batch_size:
            yield pa.concat_batches(
                [*buffer, batch.slice(0, batch_size - buffered_rows)]
            )
            batch = batch.slice(batch_size - buffered_rows)
            buffer = []
            buffered_rows = 0
        buffer.append(batch)
        buffered_rows += len(batch)
    if buffered_rows:
        yield pa.concat_batches(buffer)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert equal-length numeric lists to a float64 matrix with one row per list."""
    return np.asarray(pc.list_flatten(lists), dtype=np.float64).reshape(
        len(lists), width
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
