"""Integer indexing for hopping windows.

Window ``k`` is ``[k * stride, k * stride + size)``, measured from the Unix epoch. The windows that contain a
timestamp or overlap an interval form a *range* ``first_window .. last_window`` that is computed arithmetically,
so no job needs a range join. A range with ``first_window > last_window`` is empty.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultcast.functions.sql import floor_div
from faultcast.functions.times import MINUTE


@dataclass(frozen=True)
class WindowGrid:
    """Hopping window size and stride. The size need not be a multiple of the stride, and may be shorter."""

    size_minutes: int = 5
    stride_minutes: int = 1

    def __post_init__(self):
        if not all(
            isinstance(value, int) and value > 0
            for value in (self.size_minutes, self.stride_minutes)
        ):
            raise ValueError(
                f"window size and stride must be whole, positive minutes: {self}"
            )

    @property
    def overlap(self) -> int:
        """The maximum number of windows that can contain the same timestamp."""
        return math.ceil(self.size_minutes / self.stride_minutes)

    def _starting_by(self, timestamp: str, offset_micros: int = 0) -> str:
        """Return SQL for the last window that starts at or before ``timestamp`` minus ``offset_micros``."""
        return floor_div(
            f"unix_micros({timestamp}) - {offset_micros}", self.stride_minutes * MINUTE
        )

    def ending_after(self, timestamp: str) -> str:
        """Return SQL for the first window that ends after ``timestamp``."""
        return f"{self._starting_by(timestamp, self.size_minutes * MINUTE)} + 1"

    def holding(self, df: DataFrame, timestamp: str = "ts") -> DataFrame:
        """Add the range of windows that contain each row's timestamp."""
        return _with_range(
            df, self.ending_after(timestamp), self._starting_by(timestamp)
        )

    def overlapping(self, df: DataFrame, start: str, end: str) -> DataFrame:
        """Add the range of windows that end after ``start`` and start before ``end``."""
        return _with_range(df, self.ending_after(start), self._starting_by(end, 1))

    def spanning(self, df: DataFrame, first_ts: str, last_ts: str) -> DataFrame:
        """Add a node's span: windows starting from ``first_ts`` (floored to the stride) to ``last_ts`` (exclusive)."""
        return _with_range(
            df, self._starting_by(first_ts), self._starting_by(last_ts, 1)
        )

    def node_spans(self, df: DataFrame, timestamp: str = "ts") -> DataFrame:
        """Return one row per node with the range of windows that its timestamps span."""
        node_bounds = df.groupBy("node_id").agg(
            F.min(timestamp).alias("first_ts"), F.max(timestamp).alias("last_ts")
        )
        return self.spanning(node_bounds, "first_ts", "last_ts").drop(
            "first_ts", "last_ts"
        )

    def start_micros(self, window: str = "window_no") -> str:
        return f"{window} * {self.stride_minutes * MINUTE}L"

    def end_micros(self, window: str = "window_no") -> str:
        return f"{self.start_micros(window)} + {self.size_minutes * MINUTE}L"

    def start(self, window: str = "window_no") -> Column:
        return F.expr(f"timestamp_micros({self.start_micros(window)})")

    def end(self, window: str = "window_no") -> Column:
        return F.expr(f"timestamp_micros({self.end_micros(window)})")

    def dated(self, windows: DataFrame, *exprs: str) -> DataFrame:
        """Convert window numbers to timestamps for output, selecting ``node_id``, ``window_start`` and ``exprs``."""
        start_expr = f"timestamp_micros({self.start_micros()}) AS window_start"
        return windows.selectExpr("node_id", start_expr, *exprs)


DEFAULT_GRID = WindowGrid()


def _with_range(df: DataFrame, first: str, last: str) -> DataFrame:
    return df.withColumns({"first_window": F.expr(first), "last_window": F.expr(last)})


def explode_windows(ranges: DataFrame) -> DataFrame:
    """Explode each short range into one row per ``window_no``. Split long ranges into blocks first."""
    non_empty = ranges.filter("first_window <= last_window")
    return non_empty.selectExpr(
        "*", "explode(sequence(first_window, last_window)) AS window_no"
    )


def ranges_to_intervals(ranges: DataFrame) -> DataFrame:
    """Convert each node's ranges to half-open intervals ``[low, high)`` of window numbers."""
    return ranges.selectExpr(
        "node_id", "first_window AS low", "last_window + 1 AS high"
    )


def clip_ranges(ranges: DataFrame, spans: DataFrame) -> DataFrame:
    """Clip ranges to their node's span, dropping ranges whose node is not in ``spans``."""
    bounds = spans.selectExpr(
        "node_id", "first_window AS _lowest", "last_window AS _highest"
    )
    joined = ranges.join(bounds, "node_id")
    clipped = _with_range(
        joined, "greatest(first_window, _lowest)", "least(last_window, _highest)"
    )
    return clipped.drop("_lowest", "_highest")
