"""Bitmask representation of a node's windows, with 60 windows per row.

A *block* is 60 consecutive windows of one node, or one hour on the default grid. A set of windows is stored
as one bitmask per block in the ``windows`` column. This makes window tables 60 times smaller, lets any number
of rows be merged with a map-side ``bit_or``, and gives features and labels a common shuffle key that splits
a hot node by time. A node has one block per hour of history regardless of its row count.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultcast.functions.sql import aggregate, floor_div
from faultcast.functions.times import MINUTE
from faultcast.operators.grid import WindowGrid, explode_windows
from faultcast.operators.joins import Lookup
from faultcast.session import repartition_by_size, shuffle_partitions

WINDOWS_PER_BLOCK = 60
BLOCK_KEY = ["block", "node_id"]
#: Assigns the rows of each block to a partition and adds the partition ID as the ``TASK`` column.
Partitioner = Callable[[DataFrame], DataFrame]
TASK = "_task"
# A *superblock* (column ``era``) caps a node's blocks per task, since bad timestamps can make a node span centuries.
_BLOCKS_PER_SUPERBLOCK = 1 << 15

# SQL expressions for the first and last window numbers of the row's ``block``.
FIRST_WINDOW = f"block * {WINDOWS_PER_BLOCK}"
LAST_WINDOW = f"({FIRST_WINDOW} + {WINDOWS_PER_BLOCK - 1})"


def block_of(window: str) -> str:
    return floor_div(window, WINDOWS_PER_BLOCK)


def block_of_window_start(grid: WindowGrid) -> str:
    """Return SQL for the block of the window that starts at the row's ``window_start``."""
    return floor_div(
        "unix_micros(window_start)", WINDOWS_PER_BLOCK * grid.stride_minutes * MINUTE
    )


def range_mask(first: str = "first_window", last: str = "last_window") -> str:
    """Return SQL for the bitmask of the block's windows within a range. The mask is 0 if either bound is null."""
    low = f"greatest({first} - {FIRST_WINDOW}, 0)"
    high = f"least({last}, {LAST_WINDOW}) - {FIRST_WINDOW}"
    bits = f"shiftleft(2L, int({high})) - shiftleft(1L, int({low}))"
    return f"if({first} <= {last} AND {low} <= {high}, {bits}, 0L)"


def flag(mask: str) -> str:
    """Return SQL that evaluates to 1 if the row's ``window_no`` is set in its block's ``mask``, otherwise 0."""
    return f"int(getbit({mask}, int(window_no - {FIRST_WINDOW})))"


def explode_blocks(ranges: DataFrame) -> DataFrame:
    """Explode each range into one row per overlapping ``block``. Empty ranges stay in the block of ``last_window``."""
    first_block = block_of("least(first_window, last_window)")
    last_block = block_of("last_window")
    return ranges.selectExpr(
        "*", f"explode(sequence({first_block}, {last_block})) AS block"
    )


def _split_by_superblock(ranges: DataFrame) -> DataFrame:
    """Split each node's ranges at superblock boundaries, dropping empty ranges."""
    size = _BLOCKS_PER_SUPERBLOCK * WINDOWS_PER_BLOCK
    superblock = f"explode(sequence({floor_div('first_window', size)}, {floor_div('last_window', size)})) AS era"
    first = f"greatest(first_window, era * {size})"
    last = f"least(last_window, (era + 1) * {size} - 1)"
    exploded = ranges.filter("first_window <= last_window").selectExpr(
        "node_id", "first_window", "last_window", superblock
    )
    return exploded.selectExpr(
        "node_id", f"{first} AS first_window", f"{last} AS last_window"
    )


def explode_block_windows(block_rows: DataFrame) -> DataFrame:
    """Explode :func:`explode_blocks` output into one row per ``window_no`` in both the range and the block."""
    clipped_bounds = {
        "first_window": F.expr(f"greatest(first_window, {FIRST_WINDOW})"),
        "last_window": F.expr(f"least(last_window, {LAST_WINDOW})"),
    }
    return explode_windows(block_rows.withColumns(clipped_bounds))


def spread(blocks: DataFrame) -> DataFrame:
    """Repartition by block across all shuffle partitions before a step that multiplies the row count.

    Otherwise, adaptive query execution would see only the small input and coalesce it into a few partitions.
    """
    return blocks.repartition(shuffle_partitions(blocks.sparkSession), *BLOCK_KEY)


def repartition_by_block(df: DataFrame, block_lookup: Lookup) -> DataFrame:
    """Repartition by block, sizing partitions to fit a task based on the row and window counts of ``block_lookup``.

    DataFrames repartitioned with the same ``block_lookup`` are co-partitioned and join without another shuffle.
    """
    return repartition_by_size(
        df, BLOCK_KEY, block_lookup.total + WINDOWS_PER_BLOCK * block_lookup.n_keys
    )


def block_key(df: DataFrame) -> list[str]:
    """Return the block grouping and join key, including any :data:`Partitioner` column to avoid a shuffle."""
    return [*BLOCK_KEY, TASK] if TASK in df.columns else BLOCK_KEY


def explode_mask(blocks: DataFrame, mask: str = "windows") -> DataFrame:
    """Return one row per ``window_no`` set in ``mask``."""
    explode_expr = f"explode(sequence({FIRST_WINDOW}, {LAST_WINDOW})) AS window_no"
    return (
        blocks.filter(f"({mask}) != 0")
        .selectExpr("*", explode_expr)
        .filter(f"{flag(mask)} = 1")
    )


def blocks_to_ranges(blocks: DataFrame) -> DataFrame:
    """Return one row per contiguous run of ``windows`` in a block, as ``first_window`` and ``last_window``."""
    run_starts = explode_mask(blocks, "windows & ~shiftleft(windows, 1)")
    shifted_mask = f"shiftright(windows, int(window_no - {FIRST_WINDOW}))"
    run_end = f"window_no + bit_count({shifted_mask} & ~({shifted_mask} + 1)) - 1"
    return run_starts.selectExpr(
        "* EXCEPT (window_no)", "window_no AS first_window", f"{run_end} AS last_window"
    )


def ranges_to_blocks(ranges: DataFrame) -> DataFrame:
    """Return the union of each node's ranges as one bitmask per block."""
    return aggregate(
        explode_blocks(ranges), BLOCK_KEY, {"windows": f"bit_or({range_mask()})"}
    )


def spine_blocks(samples: DataFrame, grid: WindowGrid) -> DataFrame:
    """Return block masks of all windows in each node's span, including windows without samples."""
    superblocks = _split_by_superblock(grid.node_spans(samples))
    partitioned = superblocks.repartition(
        shuffle_partitions(samples.sparkSession), "node_id", "first_window"
    )
    return explode_blocks(partitioned).selectExpr(
        *BLOCK_KEY, f"{range_mask()} AS windows"
    )


def sampled_blocks(
    samples: DataFrame, grid: WindowGrid, spans: DataFrame | None = None
) -> DataFrame:
    """Return block masks of the non-empty windows in each node's span, with per-block sample counts in ``n_rows``.

    Every node with samples gets a row, even if it has no windows. If ``samples`` covers only part of the
    history, ``spans`` must provide each node's full window range.
    """
    block_stats = aggregate(
        explode_blocks(grid.holding(samples)),
        BLOCK_KEY,
        {
            "held": f"bit_or({range_mask()})",
            "n_rows": "count(*)",
            "first_ts": "min(ts)",
            "last_ts": "max(ts)",
        },
    )
    node_bounds = block_stats.selectExpr(
        "*",
        "min(first_ts) OVER (PARTITION BY node_id) AS node_first",
        "max(last_ts) OVER (PARTITION BY node_id) AS node_last",
    )
    with_spans = (
        grid.spanning(node_bounds, "node_first", "node_last")
        if spans is None
        else block_stats.join(spans, "node_id")
    )
    return with_spans.selectExpr(
        *BLOCK_KEY, f"held & {range_mask()} AS windows", "n_rows"
    )


def prune_blocks(blocks: DataFrame, ranges: DataFrame) -> DataFrame:
    """Keep only the blocks within the overall extent of their node's ranges."""
    bound_aggs = {
        "_from": f"min({block_of('first_window')})",
        "_to": f"max({block_of('last_window')})",
    }
    pruned = blocks.join(aggregate(ranges, ["node_id"], bound_aggs), "node_id").filter(
        "block BETWEEN _from AND _to"
    )
    return pruned.drop(*bound_aggs)


def covered(blocks: DataFrame, **ranges_by_name: DataFrame) -> DataFrame:
    """For each named DataFrame of ranges, add a bitmask of the ``windows`` covered by the node's ranges.

    Each range is recorded once per superblock, in its first block, along with its last window. Later blocks use
    the running maximum of those last windows, so a range spanning years costs no more than a one-minute range.
    """
    combined = blocks.select(*BLOCK_KEY, "windows")
    aggs = {"windows": "bit_or(windows)"}
    running_max_exprs, mask_exprs = [], []
    window_spec = "PARTITION BY node_id, era ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    for name, ranges in ranges_by_name.items():
        start_blocks = _split_by_superblock(ranges).withColumn(
            "block", F.expr(block_of("first_window"))
        )
        start_masks = start_blocks.selectExpr(
            *BLOCK_KEY, f"{range_mask()} AS {name}", f"last_window AS {name}_reach"
        )
        combined = combined.unionByName(start_masks, allowMissingColumns=True)
        aggs |= {
            name: f"coalesce(bit_or({name}), 0L)",
            f"{name}_reach": f"max({name}_reach)",
        }
        running_max_exprs.append(
            f"max({name}_reach) OVER ({window_spec}) AS {name}_until"
        )
        mask_exprs.append(
            f"windows & ({name} | {range_mask(FIRST_WINDOW, f'{name}_until')}) AS {name}"
        )
    merged = aggregate(
        combined, BLOCK_KEY, aggs | {"era": floor_div("block", _BLOCKS_PER_SUPERBLOCK)}
    )
    return (
        merged.selectExpr("*", *running_max_exprs)
        .filter("windows != 0")
        .selectExpr(*BLOCK_KEY, "windows", *mask_exprs)
    )


def pack_windows(windows: DataFrame, columns: Sequence[str], map_col: str) -> DataFrame:
    """Pack per-window values into one map per block, to be joined by block and read with :func:`unpack_window`."""
    entries = f"collect_list(struct(window_no, struct({', '.join(columns)})))"
    return aggregate(windows, BLOCK_KEY, {map_col: f"map_from_entries({entries})"})


def unpack_window(map_col: str) -> Column:
    """Return the struct for the row's window from a packed map, or null if there is no entry."""
    return F.expr(f"try_element_at({map_col}, window_no)")
