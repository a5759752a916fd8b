"""Pane-based aggregation of statistical moments over long hopping windows.

A *pane* is the longest time interval that no window boundary splits (Li et al., 2005). Each pane is aggregated
once into a count, means, variances, minima and maxima. Windows are then computed by merging these partial
aggregates, so their cost is independent of a node's sampling rate, and skewed blocks are reduced before the shuffle.

Variances are merged after centring on a value from within the window (Chan, Golub and LeVeque, 1983), which
avoids precision loss for large values with low variance.
"""

import math
from collections.abc import Mapping
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame

from faultcast.functions.sql import aggregate
from faultcast.functions.times import MINUTE, SECOND
from faultcast.operators.blocks import (
    BLOCK_KEY,
    WINDOWS_PER_BLOCK,
    FIRST_WINDOW,
    repartition_by_block,
)
from faultcast.operators.grid import WindowGrid
from faultcast.operators.hopping import (
    BLOCK_WINDOW_KEY,
    find_skewed_blocks,
    collect_window_members,
    with_window_mask,
)
from faultcast.operators.joins import Lookup

# Approximate number of input rows that take up as many bytes as one pane.
_ROWS_PER_PANE = 5


class Moment(NamedTuple):
    """A statistic over a column's non-null values, or the row count.

    ``std`` is the population standard deviation. ``slope`` is the least-squares change per second, or 0 if any
    value is null or all rows have the same timestamp.
    """

    kind: Literal["rows", "mean", "std", "min", "max", "slope"]
    column: str = "time"

    def pane_totals(self) -> dict[str, str]:
        """Return the per-pane aggregate expressions this moment requires, keyed by output column."""
        std_funcs = ["count", "avg", "var_pop", "min", "max"]
        funcs_by_kind = {
            "rows": ["count"],
            "mean": ["count", "avg"],
            "std": std_funcs,
            "slope": ["count", "avg"],
        }
        aggs = {
            f"{self.column}_{func}": f"{func}({self.column})"
            for func in funcs_by_kind.get(self.kind, [self.kind])
        }
        if self.kind == "slope":
            aggs |= {
                f"{self.column}_covar": f"covar_pop({self.column}, time)"
            } | Moment("std").pane_totals()
        return aggs

    def merged(self) -> str:
        """Return the aggregate expression that merges a window's panes into this moment."""
        x = self.column

        def weighted_mean(value: str) -> str:
            return f"try_divide(sum({x}_count * ({value})), sum({x}_count))"

        def covariance(left_col: str, right_col: str, pane_covar: str) -> str:
            a, b = (f"({name}_avg - {name}_centre)" for name in (left_col, right_col))
            return f"({weighted_mean(f'{pane_covar} + {a} * {b}')} - {weighted_mean(a)} * {weighted_mean(b)})"

        match self.kind:
            case "rows":
                return f"sum({x}_count)"
            case "mean":
                return weighted_mean(f"{x}_avg")
            case "std":
                return f"if(min({x}_min) = max({x}_max), 0D, sqrt(abs({covariance(x, x, f'{x}_var_pop')})))"
            case "slope":
                is_defined = f"sum({x}_count) = sum(time_count) AND min(time_min) < max(time_max)"
                slope = f"{covariance(x, 'time', f'{x}_covar')} / {covariance('time', 'time', 'time_var_pop')}"
                return f"if({is_defined}, {SECOND} * {slope}, 0D)"
        return f"{self.kind}({x}_{self.kind})"


def _pane_minutes(grid: WindowGrid) -> int:
    return math.gcd(grid.size_minutes, grid.stride_minutes)


def aggregate_panes(
    df: DataFrame, grid: WindowGrid, aggs: Mapping[str, str]
) -> DataFrame:
    """Aggregate to one row per block and pane, with the pane's start time as ``ts``.

    ``aggs`` may reference ``time``, a row's offset from the start of its block in microseconds.
    """
    pane_micros = _pane_minutes(grid) * MINUTE
    binned_df = df.selectExpr(
        "* EXCEPT (ts)",
        f"double(unix_micros(ts) - {grid.start_micros(FIRST_WINDOW)}) AS time",
        f"timestamp_micros(unix_micros(ts) - pmod(unix_micros(ts), {pane_micros}L)) AS ts",
    )
    return aggregate(binned_df, [*BLOCK_KEY, "ts"], aggs)


def _partition_panes(
    df: DataFrame, blocks: Lookup, grid: WindowGrid, aggs: Mapping[str, str]
) -> DataFrame:
    """Return panes partitioned by block, aggregating before the shuffle only where that reduces the data size."""
    block_minutes = (WINDOWS_PER_BLOCK - 1) * grid.stride_minutes + grid.size_minutes
    if blocks.total >= _ROWS_PER_PANE * blocks.n_keys * block_minutes / _pane_minutes(
        grid
    ):
        return repartition_by_block(aggregate_panes(df, grid, aggs), blocks)
    if not (skewed := find_skewed_blocks(blocks)):
        return aggregate_panes(repartition_by_block(df, blocks), grid, aggs)
    non_skewed_df = aggregate_panes(
        repartition_by_block(skewed.unmatched(df), blocks), grid, aggs
    )
    return non_skewed_df.unionByName(
        repartition_by_block(aggregate_panes(skewed.matched(df), grid, aggs), blocks)
    )


def window_moments(
    df: DataFrame, blocks: Lookup, grid: WindowGrid, moments: Mapping[str, Moment]
) -> DataFrame:
    """Compute the named moments for each requested window, partitioned by block.

    ``df`` contains rows already assigned to blocks, with a timestamp column ``ts``. ``blocks`` gives the
    non-empty ``windows`` to compute for each block.
    """
    aggs = {
        name: expr
        for moment in moments.values()
        for name, expr in moment.pane_totals().items()
    }
    panes_df = with_window_mask(_partition_panes(df, blocks, grid, aggs), blocks)
    centres = [
        f"array_max(members.{name}) AS {name.removesuffix('avg')}centre"
        for name in aggs
        if "_avg" in name
    ]
    windows_df = collect_window_members(panes_df, grid).selectExpr("*", *centres)
    exploded_df = windows_df.selectExpr("* EXCEPT (members)", "inline_outer(members)")
    return aggregate(
        exploded_df,
        BLOCK_WINDOW_KEY,
        {name: moment.merged() for name, moment in moments.items()},
    )
