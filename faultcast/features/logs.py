"""Syslog features per node and window, for joining with the other window features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.functions.sql import aggregate
from faultcast.functions.times import SECOND
from faultcast.operators.blocks import explode_mask, sampled_blocks, spread
from faultcast.operators.grid import DEFAULT_GRID, WindowGrid, explode_windows
from faultcast.operators.ordering import with_running_aggregates
from faultcast.sources.syslog import CRITICAL_SEVERITIES, FAILURE_TYPES
from faultcast.storage import store_with_metrics

_IS_SEVERE = f"severity IN {CRITICAL_SEVERITIES}"
_COUNT_EXPRS = {
    "log_count": "count(*)",
    "log_error_count": f"count_if({_IS_SEVERE})",
    **{
        f"log_{kind.lower().replace(' ', '_')}": f"count_if(event_type = '{kind}')"
        for kind in FAILURE_TYPES
    },
}
_LATEST_CRITICAL = f"max(unix_micros(ts)) FILTER (WHERE {_IS_SEVERE} AND event_type IN {FAILURE_TYPES})"
_WINDOW_KEY = ["node_id", "window_no"]


def build_log_features(
    samples: DataFrame, events: DataFrame, grid: WindowGrid = DEFAULT_GRID
) -> DataFrame:
    """Count total, error-level and per-failure-type log events for each node window that contains a sample.

    ``since_critical_s`` is the time from the node's last critical event before the window to the window's start,
    with unbounded lookback, or null if there was none. Events after a window's end never affect its features.
    Events are pre-aggregated per stride, so a log storm produces no more intermediate rows than a single event.
    """
    stride_aggs = {**_COUNT_EXPRS, "critical": _LATEST_CRITICAL}
    strides = aggregate(
        grid.holding(events), ["node_id", "first_window", "last_window"], stride_aggs
    )
    # Count a stride's events in the windows that contain them; one extra window carries the critical timestamp forward.
    inside = "window_no < last_window"
    exploded = explode_windows(
        strides.withColumn("last_window", F.col("last_window") + 1)
    ).selectExpr(
        *_WINDOW_KEY,
        *[f"if({inside}, {name}, 0) AS {name}" for name in _COUNT_EXPRS],
        f"if({inside}, NULL, critical) AS past",
    )
    sampled = explode_mask(spread(sampled_blocks(samples, grid))).selectExpr(
        *_WINDOW_KEY, "true AS sampled"
    )
    aggs = {name: f"coalesce(sum({name}), 0)" for name in _COUNT_EXPRS} | {
        "past": "max(past)",
        "sampled": "any(sampled)",
    }
    merged = aggregate(
        exploded.unionByName(sampled, allowMissingColumns=True), _WINDOW_KEY, aggs
    )
    windows, (n_rows,) = store_with_metrics(
        merged.filter("sampled OR past IS NOT NULL"), "count(*)"
    )
    cumulative = with_running_aggregates(
        windows,
        ["node_id"],
        ["window_no"],
        {},
        {"negated_latest": -F.col("past")},
        n_rows=n_rows,
    )
    since_critical = (
        f"({grid.start_micros()} + negated_latest) / {SECOND}D AS since_critical_s"
    )
    return grid.dated(cumulative.filter("sampled"), *_COUNT_EXPRS, since_critical)
