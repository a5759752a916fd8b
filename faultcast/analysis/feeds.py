"""Data quality reports for the raw feeds: rejected, duplicate, incomplete and late rows, and telemetry gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.features.labels import get_outage_ranges
from faultcast.functions.sql import aggregate
from faultcast.functions.times import seconds_between
from faultcast.operators.blocks import (
    ranges_to_blocks,
    explode_mask,
    spine_blocks,
    spread,
    blocks_to_ranges,
)
from faultcast.operators.grid import (
    DEFAULT_GRID,
    WindowGrid,
    ranges_to_intervals,
    explode_windows,
)
from faultcast.operators.intervals import with_covered_length
from faultcast.operators.ordering import with_previous
from faultcast.schema import METRICS
from faultcast.sources import flows, syslog, telemetry, tickets
from faultcast.storage import materialize

_REJECT_REASONS = {
    "telemetry": telemetry.with_reject_reason,
    "flows": flows.with_reject_reason,
    "syslog": syslog.with_reject_reason,
    "outages": tickets.with_reject_reason,
}


def get_rejected_rows(source: str, raw_df: DataFrame) -> DataFrame:
    """Return the raw rows excluded from all features and labels, with their ``source`` and rejection ``reason``."""
    return _REJECT_REASONS[source](raw_df.withColumn("source", F.lit(source))).filter(
        "reason IS NOT NULL"
    )


def summarize_quality_by_node(landed_df: DataFrame) -> DataFrame:
    """Summarize telemetry per node: invalid timestamps, duplicates, incomplete rows, time range and maximum delay."""
    typed_df = telemetry.cast_telemetry(landed_df).filter("node_id IS NOT NULL")
    is_incomplete = " OR ".join(f"{metric} IS NULL" for metric in METRICS)
    timestamp_stats = aggregate(
        typed_df.withColumn("delay", seconds_between("ts", "landed_at")),
        ["node_id", "ts"],
        {
            "n": "count(*)",
            "flawed": f"count_if(ts IS NOT NULL AND ({is_incomplete}))",
            "delay": "max(delay)",
        },
    )
    aggs = {
        "n_rows": "sum(n)",
        "n_bad_time": "sum(if(ts IS NULL, n, 0))",
        "n_repeated": "sum(if(ts IS NULL, 0, n - 1))",
        "n_incomplete": "sum(flawed)",
        "first_ts": "min(ts)",
        "last_ts": "max(ts)",
        "max_delay_s": "max(delay)",
    }
    return aggregate(timestamp_stats, ["node_id"], aggs)


def count_samples_per_window(
    samples: DataFrame, grid: WindowGrid = DEFAULT_GRID
) -> DataFrame:
    """Return each node's windows with their end time and sample count, including empty windows."""
    keys = ["node_id", "window_no"]
    spine = explode_mask(spread(spine_blocks(samples, grid))).selectExpr(
        *keys, "false AS is_sample"
    )
    exploded = explode_windows(grid.holding(samples)).selectExpr(
        *keys, "true AS is_sample"
    )
    counts = aggregate(
        spine.union(exploded),
        keys,
        {"n_samples": "count_if(is_sample)", "own": "any(NOT is_sample)"},
    )
    return grid.dated(
        counts.filter("own").withColumn("window_end", grid.end()),
        "window_end",
        "n_samples",
    )


def find_telemetry_gaps(
    samples: DataFrame, outages: DataFrame, grid: WindowGrid = DEFAULT_GRID
) -> DataFrame:
    """Find each node's maximal runs of empty windows, and count the windows in each that overlap an outage.

    Empty windows are excluded from the dataset, so the models cannot learn from crises in these gaps.
    Gaps are derived from the boundaries of sampled ranges, so the cost is independent of gap length.
    """
    ranges = blocks_to_ranges(ranges_to_blocks(grid.holding(samples))).select(
        "node_id", "first_window", "last_window"
    )
    if grid.size_minutes < grid.stride_minutes:
        # Samples can fall between windows shorter than the stride, so a node's first or last window may be empty too.
        edges = "explode(array(first_window - 1, last_window + 1)) AS edge"
        ranges = ranges.union(
            grid.node_spans(samples)
            .selectExpr("node_id", edges)
            .select("node_id", "edge", "edge")
        )
    lagged = with_previous(
        materialize(ranges), ["node_id"], ["first_window"], ["last_window"]
    )
    gaps = lagged.selectExpr(
        "node_id", "previous.last_window + 1 AS low", "first_window AS high"
    ).filter("low < high")
    return with_covered_length(
        gaps, ranges_to_intervals(get_outage_ranges(outages, grid))
    ).select(
        "node_id",
        grid.start("low").alias("first_window"),
        grid.start("(high - 1)").alias("last_window"),
        F.expr("high - low AS n_windows"),
        F.col("covered").alias("n_outage_windows"),
    )


def summarize_deliveries(telemetry_df: DataFrame) -> DataFrame:
    """Return row and node counts and the event-time range per ``delivery``, the start time of a collector's batch.

    ``n_late`` counts rows timestamped before that time, and ``first_ts`` shows how far back features need rebuilding.
    """
    aggs = {
        "n_rows": "count(*)",
        "n_nodes": "count(DISTINCT node_id)",
        "n_late": "count_if(ts < delivery)",
        "first_ts": "min(ts)",
        "last_ts": "max(ts)",
    }
    return aggregate(telemetry_df, ["delivery"], aggs)
