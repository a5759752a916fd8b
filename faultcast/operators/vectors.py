"""Utilities for converting numeric columns to NumPy arrays on executors and summing per-partition results."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

_PARTIAL_SUM_SCHEMA = "part int, singles binary, weight double, vector binary"
_FAN_IN = 32


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix with one row per array."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def rechunk(matrices: Iterator[np.ndarray], chunk_size: int) -> Iterator[np.ndarray]:
    """Yield the input rows in matrices of ``chunk_size`` rows. The last one may be smaller."""
    buffer = None
    for matrix in matrices:
        buffer = matrix if buffer is None else np.concatenate([buffer, matrix])
        while len(buffer) >= chunk_size:
            yield buffer[:chunk_size]
            buffer = buffer[chunk_size:]
    if buffer is not None and len(buffer):
        yield buffer


@dataclass(frozen=True)
class WeightedVector:
    """A float64 vector consisting of ``weight * values`` followed by ``rest``.

    Float32 values are serialized as is and weighted by the receiver, which halves their size without rounding.
    """

    values: np.ndarray
    weight: float
    rest: Sequence[float]

    def __array__(
        self, dtype: type | None = None, copy: bool | None = None
    ) -> np.ndarray:
        return np.asarray(
            np.append(self.values.astype(np.float64) * self.weight, self.rest), dtype
        )


def _partial_sum(
    partition_id: int, vector: np.ndarray | WeightedVector
) -> pa.RecordBatch:
    float32_bytes, weight = b"", 1.0
    if isinstance(vector, WeightedVector) and vector.values.dtype == np.float32:
        float32_bytes = vector.values.tobytes()
        weight = float(vector.weight)
        vector = vector.rest
    columns = {
        "singles": [float32_bytes],
        "weight": [weight],
        "vector": [np.asarray(vector, np.float64).tobytes()],
    }
    return pa.record_batch({"part": pa.array([partition_id], pa.int32())} | columns)


def _add_in_order(partial_sums: list[tuple[int, bytes, float, bytes]]) -> np.ndarray:
    return sum(
        np.asarray(
            WeightedVector(
                np.frombuffer(float32_bytes, np.float32),
                weight,
                np.frombuffer(rest, np.float64),
            )
        )
        for _, float32_bytes, weight, rest in sorted(partial_sums)
    )


def _merge_group(key: tuple, group: pa.Table) -> pa.Table:
    total = _add_in_order(
        [tuple(row.values()) for row in group.drop_columns("parent").to_pylist()]
    )
    return pa.Table.from_batches([_partial_sum(key[0].as_py(), total)])


def sum_over_partitions(
    df: DataFrame,
    n_partitions: int,
    partition_func: Callable[[Iterator[pa.RecordBatch]], np.ndarray | WeightedVector],
    on_executors: bool = False,
) -> np.ndarray:
    """Apply ``partition_func`` to each of the ``n_partitions`` partitions and sum the resulting vectors.

    Uses a tree reduction, so no process receives more than 32 vectors. They are added in partition order,
    so the result is bitwise reproducible regardless of task scheduling. If ``on_executors`` is set, the final
    reduction also runs on an executor, at the cost of one extra stage, and the driver receives only the total.
    """

    def compute_partial_sum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _partial_sum(TaskContext.get().partitionId(), partition_func(batches))

    partial_sums_df = df.mapInArrow(compute_partial_sum, _PARTIAL_SUM_SCHEMA)
    while n_partitions > (1 if on_executors else _FAN_IN):
        grouped = partial_sums_df.selectExpr(
            "*", f"int(part div {_FAN_IN}) AS parent"
        ).groupBy("parent")
        partial_sums_df = grouped.applyInArrow(_merge_group, _PARTIAL_SUM_SCHEMA)
        n_partitions = math.ceil(n_partitions / _FAN_IN)
    return _add_in_order([tuple(row) for row in partial_sums_df.collect()])
