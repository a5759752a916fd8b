"""Train, validation and test splits of windows, so that models are evaluated on later data."""

import logging
import math
from bisect import bisect_right
from fractions import Fraction
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from faultcast.functions.sql import aggregate, floor_div, quoted
from faultcast.functions.times import DAY, HOUR, MINUTE, timestamp_literal
from faultcast.operators.ordering import with_row_number
from faultcast.schema import LABEL, WINDOW_DAY
from faultcast.settings import SplitShares
from faultcast.storage import materialize

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

MIN_TIMESTAMPS = 10
MIN_NORMAL_ROWS = 100

logger = logging.getLogger(__name__)


def _fraction_to_count(n: int, fraction: float) -> int:
    return math.floor(n * Fraction(str(fraction)))


def row_hash(rows: DataFrame, seed: int, salt: str) -> Column:
    """Return a deterministic, pseudo-random hash of each row that is independent of partitioning.

    Rows are identified by ``row_no`` if present, otherwise by their keys and flags. Fractional columns are
    excluded because their low-order bits may differ between two builds of the same dataset.
    """
    exact_cols = [
        field.name
        for field in rows.schema
        if not isinstance(field.dataType, FractionalType)
    ]
    key_cols = (
        ["row_no"]
        if "row_no" in exact_cols
        else [name for name in exact_cols if name not in (LABEL, WINDOW_DAY)]
    )
    return F.xxhash64(F.lit(f"{seed}/{salt}"), *map(quoted, key_cols))


class Timeline:
    """A sorted index of the distinct ``window_start`` values, built in one scan.

    All windows in a grid start at the same offset within the minute, so each hour's start times fit in one
    bitmask. A year of history takes 8,760 bitmasks, regardless of row count.
    """

    def __init__(self, rows: DataFrame):
        self._by_day = WINDOW_DAY in rows.columns
        micros_expr = "unix_micros(window_start)"
        time_parts_df = rows.selectExpr(
            f"{floor_div(micros_expr, HOUR)} AS hour",
            f"int(pmod({micros_expr}, {HOUR}) div {MINUTE}) AS minute",
            f"pmod({micros_expr}, {MINUTE}) AS offset",
        )
        masks_df = aggregate(
            time_parts_df,
            ["hour", "offset"],
            {"minutes": "bit_or(shiftleft(1L, minute))"},
        )
        self._masks = sorted(masks_df.collect())
        self._earlier = [
            0,
            *accumulate(mask.minutes.bit_count() for mask in self._masks),
        ]

    def __len__(self) -> int:
        return self._earlier[-1]

    def time_at(self, position: int) -> int:
        """Return the timestamp at a zero-based position, in microseconds since the Unix epoch."""
        hour = self._masks[bisect_right(self._earlier, position) - 1].hour
        masks = [mask for mask in self._masks if mask.hour == hour]
        start_offsets = sorted(
            minute * MINUTE + mask.offset
            for mask in masks
            for minute in range(60)
            if mask.minutes >> minute & 1
        )
        n_before_hour = self._earlier[self._masks.index(masks[0])]
        return hour * HOUR + start_offsets[position - n_before_hour]

    def from_position(self, position: int) -> Column:
        """Return a predicate for rows at or after the timestamp at ``position``.

        On a table partitioned by day, both the predicate and its negation allow partition pruning.
        """
        cutoff = self.time_at(position)
        at_or_after = F.col("window_start") >= timestamp_literal(cutoff)
        if not self._by_day:
            return at_or_after
        day = F.col(WINDOW_DAY)
        cutoff_day = F.date_from_unix_date(F.lit(cutoff // DAY))
        return (day > cutoff_day) | ((day == cutoff_day) & at_or_after)

    def split_positions(self, fractions: SplitShares) -> tuple[int, int]:
        """Return the start positions of the validation and test splits. Each gets at least one timestamp."""
        test_start = len(self) - max(1, _fraction_to_count(len(self), fractions.test))
        return (
            max(
                0,
                test_start
                - max(1, _fraction_to_count(len(self), fractions.validation)),
            ),
            test_start,
        )

    def split(self, rows: DataFrame, fractions: SplitShares) -> DataFrame:
        is_held_out, is_test = map(self.from_position, self.split_positions(fractions))
        if not self._by_day:
            return _with_split(rows, is_test, is_held_out)
        # Use a union so that a downstream filter on the split scans only that split's day partitions.
        predicates = {
            TRAIN: ~is_held_out,
            VALIDATION: is_held_out & ~is_test,
            TEST: is_test,
        }
        split_dfs = [
            rows.filter(predicate).withColumn("split", F.lit(split))
            for split, predicate in predicates.items()
        ]
        return reduce(DataFrame.union, split_dfs)


def in_test_period(rows: DataFrame, fraction: float = SplitShares.test) -> Column:
    """Return a predicate for rows in the latest ``fraction`` of distinct timestamps, always including the last."""
    timeline = Timeline(rows)
    if not timeline:
        return F.lit(False)
    return timeline.from_position(
        len(timeline) - max(1, _fraction_to_count(len(timeline), fraction))
    )


def _with_split(rows: DataFrame, is_test: Column, is_held_out: Column) -> DataFrame:
    return rows.withColumn(
        "split", F.when(is_test, TEST).when(is_held_out, VALIDATION).otherwise(TRAIN)
    )


def split_at_random(
    rows: DataFrame, fractions: SplitShares = SplitShares(), seed: int = 7
) -> DataFrame:
    """Assign ``split`` randomly, giving test and validation their exact fraction of the rows, rounded down."""
    n_rows = rows.count()
    n_test = _fraction_to_count(n_rows, fractions.test)
    n_held_out = n_test + _fraction_to_count(n_rows, fractions.validation)
    numbered_df = with_row_number(
        rows.withColumn("_lot", row_hash(rows, seed, "split")), ["_lot"], "_draw"
    )
    return _with_split(
        numbered_df, F.col("_draw") <= n_test, F.col("_draw") <= n_held_out
    ).drop("_lot", "_draw")


def split_by_time(
    rows: DataFrame, fractions: SplitShares = SplitShares(), seed: int = 7
) -> DataFrame:
    """Assign ``split`` chronologically by distinct timestamp: train first, then validation, then test.

    Falls back to a random split below ten distinct timestamps, where a chronological split is not meaningful.
    """
    timeline = Timeline(rows)
    if len(timeline) < MIN_TIMESTAMPS:
        return materialize(split_at_random(rows, fractions, seed))
    return timeline.split(rows, fractions)


def normal_windows(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Return the non-crisis rows and False, or fall back to all rows and True if there are too few to train on."""
    normal_df = rows.filter(F.col(LABEL) == 0)
    if normal_df.count() >= MIN_NORMAL_ROWS:
        return normal_df, False
    logger.warning(
        "fewer than %d normal windows: using all windows instead", MIN_NORMAL_ROWS
    )
    return rows, True


def part(rows: DataFrame, split: str) -> DataFrame:
    return rows.filter(F.col("split") == split)


def balance_by_split(rows: DataFrame) -> DataFrame:
    """Return each split's time range and class counts, plus the class-balancing ``pos_weight`` for train."""
    counts_df = rows.groupBy("split", "window_start").agg(
        F.sum(LABEL).alias("hits"), F.count("*").alias("n")
    )
    return counts_df.groupBy("split").agg(
        F.min("window_start").alias("first_window"),
        F.max("window_start").alias("last_window"),
        F.count("*").alias("n_times"),
        F.sum("hits").alias("n_positive"),
        F.expr("sum(n - hits) AS n_negative"),
        F.expr(
            f"if(split = '{TRAIN}', try_divide(sum(n - hits), sum(hits)), NULL) AS pos_weight"
        ),
    )
