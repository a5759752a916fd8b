"""Helpers for processing Arrow text batches in size-bounded slices, and for the resulting ragged arrays."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH_BYTES = 4 << 20
SLICE_BYTES = 1 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive slices of whole texts, each about ``target_bytes`` plus the size of its last text."""
    # Add a fixed per-row overhead so that slices of empty texts are also bounded.
    row_bytes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 128
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(row_bytes)[:-1] // target_bytes, prepend=-1)
    )
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    ]


def plain_text(name: str = "text") -> Column:
    """Cast a column to strings Python can decode: nulls become empty, invalid UTF-8 becomes replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit("")).alias(
        name
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    Each batch has several off-heap copies, held by allocators that retain their peak memory. At Spark's
    default of 64 MiB, that costs an executor hundreds of megabytes per core.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def map_text_column(
    df: DataFrame,
    name: str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to the :func:`plain_text` of a column of ``df``, one slice at a time."""

    def map_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in slice_by_bytes(texts, slice_bytes)]
        )

    limit_arrow_batch_size(df.sparkSession)
    return F.arrow_udf(map_slices, return_type)(plain_text(name))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with a capped batch size, for rows containing text or other large values."""
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every segment."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_boundary[1:-1])
    offsets = np.flatnonzero(is_boundary)
    return sorted_values[offsets[:-1]], offsets[1:] - offsets[:-1]
