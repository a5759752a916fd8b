"""Conversion of DataFrame columns to model input matrices.

Region indicators that are not already columns are never materialized. Instead, each row carries its region name,
which reaches the first layer as a *slot*: an index into the one-hot indicators. This keeps the per-row cost in
Spark, in memory and in that layer independent of the number of regions.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from faultcast.features import regions
from faultcast.functions.sql import double_array
from faultcast.operators.vectors import as_matrix

# Maximum number of rows and of input values per batch passed to a network.
_ROWS_AT_ONCE, _CELLS_AT_ONCE = 1024, 1 << 22


@dataclass(frozen=True, eq=False)
class SlotMatrix:
    """A matrix of ``dense`` columns followed by sparsely stored one-hot indicators.

    Indicators equal ``unset``, plus ``rise`` at each row's slot. A slot of -1 sets no indicator. The matrix products
    of a network's first layer run without densifying; for any other use it acts like the full matrix.
    """

    dense: np.ndarray
    slots: np.ndarray
    unset: np.ndarray
    rise: np.ndarray

    # Make NumPy defer ``array @ self`` to this class.
    __array_priority__ = 1

    @classmethod
    def of(cls, dense: np.ndarray, slots: np.ndarray, n_slots: int) -> "SlotMatrix":
        return cls(dense, slots, np.zeros(n_slots), np.ones(n_slots))

    @property
    def shape(self) -> tuple[int, int]:
        return len(self.dense), self.dense.shape[1] + len(self.unset)

    def __len__(self) -> int:
        return len(self.dense)

    def __getitem__(self, rows: np.ndarray | slice) -> "SlotMatrix":
        return replace(self, dense=self.dense[rows], slots=self.slots[rows])

    def astype(self, dtype: type) -> "SlotMatrix":
        return SlotMatrix(
            self.dense.astype(dtype),
            self.slots,
            self.unset.astype(dtype),
            self.rise.astype(dtype),
        )

    def standardized(self, mean: np.ndarray, scale: np.ndarray) -> "SlotMatrix":
        n = self.dense.shape[1]
        dense = (self.dense - mean[:n]) / scale[:n]
        unset = (self.unset - mean[n:]) / scale[n:]
        return SlotMatrix(dense, self.slots, unset, self.rise / scale[n:])

    def rises(self) -> np.ndarray:
        """Return the offset of each row's active indicator from its unset value."""
        return self.rise[self.slots] * (self.slots >= 0)

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        dense_weights, slot_weights = np.split(weights, [self.dense.shape[1]])
        return (
            self.dense @ dense_weights
            + self.unset @ slot_weights
            + self.rises()[:, None] * slot_weights[self.slots]
        )

    def __rmatmul__(self, grad: np.ndarray) -> np.ndarray:
        slot_grad = np.outer(grad.sum(axis=1), self.unset)
        np.add.at(slot_grad.T, self.slots, (grad * self.rises()).T)
        return np.hstack([grad @ self.dense, slot_grad])

    def __array__(
        self, dtype: type | None = None, copy: bool | None = None
    ) -> np.ndarray:
        full = np.hstack(
            [self.dense, np.broadcast_to(self.unset, (len(self), len(self.unset)))],
            dtype=dtype,
        )
        full[
            np.arange(len(self)), self.slots % len(self.unset) + self.dense.shape[1]
        ] += self.rises()
        return full

    def __rsub__(self, other: np.ndarray) -> np.ndarray:
        return other - np.asarray(self)


Matrix = np.ndarray | SlotMatrix


def mask_columns(matrix: Matrix, mask: np.ndarray) -> Matrix:
    """Return the matrix with the masked columns set to 0, which is the training mean of a scaled feature."""
    if not isinstance(matrix, SlotMatrix):
        return np.where(mask, 0.0, matrix)
    dense_mask, slot_mask = np.split(mask, [matrix.dense.shape[1]])
    return SlotMatrix(
        mask_columns(matrix.dense, dense_mask),
        matrix.slots,
        mask_columns(matrix.unset, slot_mask),
        mask_columns(matrix.rise, slot_mask),
    )


def get_batch_slices(matrix: Matrix) -> list[slice]:
    """Return consecutive row slices, sized to keep each layer's activations small."""
    batch_size = max(min(_ROWS_AT_ONCE, _CELLS_AT_ONCE // matrix.shape[1]), 1)
    return [
        slice(start, start + batch_size) for start in range(0, len(matrix), batch_size)
    ]


@dataclass(frozen=True)
class InputLayout:
    """The order of a model's inputs: features read from ``columns``, followed by indicators for ``regions``."""

    columns: tuple[str, ...]
    regions: tuple[str, ...] = ()

    @classmethod
    def of(cls, rows: DataFrame, features: Sequence[str]) -> "InputLayout":
        """Infer the layout, using slots if the indicators come last and ``rows`` has ``region`` in their place."""
        dense_cols = tuple(
            name for name in features if not name.startswith(regions.INDICATOR_PREFIX)
        )
        indicators = features[len(dense_cols) :]
        columns = set(rows.columns)
        if (
            "region" not in columns
            or tuple(features[: len(dense_cols)]) != dense_cols
            or columns.intersection(indicators)
        ):
            return cls(tuple(features))
        return cls(dense_cols, tuple(map(regions.indicated_region, indicators)))

    def selection(self) -> list[str]:
        """Return the SQL expressions for the columns that :meth:`matrix` reads."""
        region_expr = "region" if self.regions else "NULL"
        return [
            f"{double_array(self.columns)} AS _features",
            f"string({region_expr}) AS _region",
        ]

    def slots(self, batch: pa.RecordBatch) -> np.ndarray:
        return (
            pc.index_in(batch["_region"], pa.array(self.regions, pa.string()))
            .fill_null(-1)
            .to_numpy()
        )

    def assembled(self, dense: np.ndarray, slots: np.ndarray) -> Matrix:
        return SlotMatrix.of(dense, slots, len(self.regions)) if self.regions else dense

    def matrix(self, batch: pa.RecordBatch) -> Matrix:
        return self.assembled(as_matrix(batch["_features"]), self.slots(batch))
