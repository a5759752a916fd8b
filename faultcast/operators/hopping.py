"""Per-node hopping window aggregation."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.functions.sql import aggregate
from faultcast.functions.times import SECOND
from faultcast.operators.blocks import (
    BLOCK_KEY,
    FIRST_WINDOW,
    LAST_WINDOW,
    Partitioner,
    block_key,
    explode_block_windows,
    explode_mask,
    flag,
    repartition_by_block,
)
from faultcast.operators.grid import WindowGrid
from faultcast.operators.joins import Lookup
from faultcast.operators.quantiles import Quantile, grouped_quantiles
from faultcast.session import task_rows

BLOCK_WINDOW_KEY = [*BLOCK_KEY, "window_no"]


def _with_time_offset(members: DataFrame, grid: WindowGrid) -> DataFrame:
    return members.selectExpr(
        "*", f"(unix_micros(ts) - {grid.start_micros()}) / {SECOND}D AS offset_s"
    )


def _explode_window_members(block_rows: DataFrame, grid: WindowGrid) -> DataFrame:
    """Emit each row once per window that contains it and is set in its block's ``windows`` mask."""
    return _with_time_offset(
        explode_block_windows(grid.holding(block_rows)).filter(
            f"{flag('windows')} = 1"
        ),
        grid,
    )


def collect_window_members(block_rows: DataFrame, grid: WindowGrid) -> DataFrame:
    """Return one row per window in each block's ``windows`` mask, with its rows in the ``members`` array.

    Collecting a list per window is slow, so each block's rows are sorted by time once and sliced per window.
    Sorting the window boundaries together with the timestamps gives the number of rows before each boundary.
    """
    key_cols = block_key(block_rows)
    group_cols = [*key_cols, "windows"]
    fields = ", ".join(
        [
            "ts",
            *[name for name in block_rows.columns if name not in (*group_cols, "ts")],
        ]
    )
    bound_fns = {"start": grid.start_micros, "end": grid.end_micros}
    array_aggs = {"listed": f"sort_array(collect_list(struct({fields})))"}
    for name, bound_fn in bound_fns.items():
        bounds = f"sequence({bound_fn(FIRST_WINDOW)}, {bound_fn(LAST_WINDOW)}, {grid.start_micros('1')})"
        array_aggs[f"{name}s"] = (
            f"sort_array(concat(collect_list(unix_micros(ts)), {bounds}))"
        )
    position_exprs = [
        f"int(array_position({name}s, {bound_fn()}) - (window_no - {FIRST_WINDOW})) AS {name}_place"
        for name, bound_fn in bound_fns.items()
    ]
    windows = explode_mask(aggregate(block_rows, group_cols, array_aggs)).selectExpr(
        "*", *position_exprs
    )
    return windows.selectExpr(
        *key_cols,
        "window_no",
        "slice(listed, start_place, end_place - start_place) AS members",
    )


def with_window_mask(
    block_rows: DataFrame, block_lookup: Lookup, partitioner: Partitioner | None = None
) -> DataFrame:
    """Inner join already partitioned rows to their block's ``windows`` mask, preserving their partitioning."""
    masks = block_lookup.table.drop("n_rows")
    return block_rows.join(
        (partitioner(masks) if partitioner else masks).hint("shuffle_hash"),
        block_key(block_rows),
    )


def find_skewed_blocks(block_lookup: Lookup) -> Lookup | None:
    """Return the blocks that exceed the per-task row limit, or None if there are none."""
    limit = task_rows(block_lookup.table.sparkSession)
    return (
        Lookup(block_lookup.table.filter(f"n_rows > {limit}"), BLOCK_KEY)
        if block_lookup.largest > limit
        else None
    )


def _aggregate_within_blocks(
    block_rows: DataFrame,
    block_lookup: Lookup,
    grid: WindowGrid,
    aggs: Mapping[str, str],
    quantiles: Mapping[str, Quantile],
    partitioner: Partitioner | None,
) -> DataFrame:
    """Aggregate by window, shuffling each block to one partition before exploding its rows into windows."""
    partitioned = with_window_mask(
        (
            partitioner(block_rows)
            if partitioner
            else repartition_by_block(block_rows, block_lookup)
        ),
        block_lookup,
        partitioner,
    )
    window_key = [*block_key(partitioned), "window_no"]
    if not quantiles:
        return aggregate(_explode_window_members(partitioned, grid), window_key, aggs)
    # Use infinity as a null sentinel: arrays without nulls can be filtered and sorted in generated code.
    quantile_cols = {quantile.column for quantile in quantiles.values()}
    null_sentinel = "double('inf')"
    filled = partitioned.withColumns(
        {name: F.coalesce(name, F.lit(math.inf)) for name in quantile_cols}
    )
    sort_exprs = [
        f"sort_array(array_remove(members.{quantile.column}, {null_sentinel})) AS {name}"
        for name, quantile in quantiles.items()
    ]
    quantile_exprs = [
        f"{quantile.of_sorted(name)} AS {name}" for name, quantile in quantiles.items()
    ]
    windows = (
        collect_window_members(filled, grid)
        .selectExpr("*", *sort_exprs)
        .selectExpr(*window_key, "members", *quantile_exprs)
    )
    if not aggs:
        return windows.drop("members")
    # The arrays are never empty. inline_outer only stops Catalyst from re-evaluating the slice to check for that.
    members = _with_time_offset(
        windows.selectExpr(*window_key, *quantiles, "inline_outer(members)"), grid
    )
    members = members.withColumns(
        {name: F.expr(f"nullif({name}, {null_sentinel})") for name in quantile_cols}
    )
    return aggregate(
        members, window_key, {**aggs, **{name: f"max({name})" for name in quantiles}}
    )


def aggregate_windows(
    block_rows: DataFrame,
    block_lookup: Lookup,
    grid: WindowGrid,
    aggs: Mapping[str, str],
    quantiles: Mapping[str, Quantile],
    partitioner: Partitioner | None = None,
) -> DataFrame:
    """Compute aggregates and exact quantiles, returning one row per requested window, partitioned by block.

    ``block_rows`` contains rows already assigned to blocks, with a timestamp ``ts``. ``block_lookup`` lists each
    block's non-empty windows. ``aggs`` may reference ``offset_s``, a row's offset in seconds from the window start.

    A regular block is shuffled once in full. A skewed block, too large for one task, is aggregated map-side
    instead of being shuffled whole. If given, ``partitioner`` determines the output partitioning.
    """
    if not (skewed_blocks := find_skewed_blocks(block_lookup)):
        return _aggregate_within_blocks(
            block_rows, block_lookup, grid, aggs, quantiles, partitioner
        )
    members = _explode_window_members(
        skewed_blocks.matched(block_rows).drop("n_rows"), grid
    )
    if quantiles:
        skewed_df = grouped_quantiles(members, BLOCK_WINDOW_KEY, quantiles, aggs)
    else:
        skewed_df = aggregate(members, BLOCK_WINDOW_KEY, aggs)
    regular_df = _aggregate_within_blocks(
        skewed_blocks.unmatched(block_rows),
        block_lookup,
        grid,
        aggs,
        quantiles,
        partitioner,
    )
    return regular_df.unionByName(
        partitioner(skewed_df)
        if partitioner
        else repartition_by_block(skewed_df, block_lookup)
    )
