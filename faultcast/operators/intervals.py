"""Interval operations that use a per-node sweep line instead of pairwise joins."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.functions.sql import aggregate
from faultcast.operators.ordering import with_running_aggregates
from faultcast.session import shuffle_partitions, task_rows
from faultcast.storage import materialize, store_with_metrics


def merge_adjacent(ranges: DataFrame, aggs: Mapping[str, str]) -> DataFrame:
    """Merge each node's adjacent, disjoint window ranges into maximal runs, computing ``n_windows`` and ``aggs``.

    Uses the gaps-and-islands technique: within a run, the window number and the cumulative window count
    increase together, so their difference identifies the run.
    """
    with_sizes = materialize(
        ranges.selectExpr("*", "last_window - first_window + 1 AS n_windows")
    )
    cumulative = with_running_aggregates(
        with_sizes, ["node_id"], ["first_window"], {"_so_far": F.col("n_windows")}
    )
    bound_aggs = {
        "first_window": "min(first_window)",
        "last_window": "max(last_window)",
    }
    runs = cumulative.selectExpr("*", "last_window - _so_far AS _run")
    return aggregate(
        runs, ["node_id", "_run"], {**bound_aggs, "n_windows": "sum(n_windows)", **aggs}
    ).drop("_run")


def depth_changes(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each point ``at`` where a group's count of active ``[low, high)`` intervals changes by ``step`` to ``depth``."""
    endpoints = intervals.filter("low < high").selectExpr(
        *keys, "stack(2, low, 1, high, -1) AS (at, step)"
    )
    deltas, (n_rows,) = store_with_metrics(
        aggregate(endpoints, [*keys, "at"], {"step": "sum(step)"}).filter("step != 0"),
        "count(*)",
    )
    return with_running_aggregates(
        deltas, keys, ["at"], {"depth": F.col("step")}, n_rows=n_rows
    )


def length_at_depth(min_depth: int) -> str:
    """Return a SQL aggregate over :func:`depth_changes` for the length covered by at least ``min_depth`` intervals."""
    return f"sum(at * (int(depth - step >= {min_depth}) - int(depth >= {min_depth})))"


def merge_overlapping(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the union of each group's ``[low, high)`` intervals as disjoint intervals.

    A merged interval starts wherever the number of active intervals rises from zero.
    """
    endpoints, (n_rows,) = store_with_metrics(
        depth_changes(intervals, keys).filter("depth = step OR depth = 0"), "count(*)"
    )
    numbered = with_running_aggregates(
        endpoints, keys, ["at"], {"stretch": F.expr("int(depth > 0)")}, n_rows=n_rows
    )
    return aggregate(
        numbered, [*keys, "stretch"], {"low": "min(at)", "high": "max(at)"}
    ).drop("stretch")


def _integrate_steps(
    intervals: DataFrame, deltas: DataFrame, delta_cols: Sequence[str]
) -> DataFrame:
    """Integrate step functions over each distinct interval, given their changes in ``delta_cols`` at positions ``at``.

    The integral up to x is the sum of delta * (x - at) over all preceding deltas. Two running sums evaluate it at
    both endpoints of an interval, and the result is the difference.
    """
    endpoints = intervals.selectExpr(
        "node_id", "low", "high", "stack(2, low, -1, high, 1) AS (at, side)"
    )
    sweep_points, (n_rows,) = store_with_metrics(
        endpoints.unionByName(deltas, allowMissingColumns=True).fillna(
            0, list(delta_cols)
        ),
        "count(*)",
    )
    sums = {f"{name}_level": F.col(name) for name in delta_cols}
    sums |= {f"{name}_passed": F.expr(f"{name} * at") for name in delta_cols}
    cumulative = with_running_aggregates(
        sweep_points, ["node_id"], ["at", "low", "high"], sums, n_rows=n_rows
    )
    integrals = {
        name: f"sum(side * ({name}_level * at - {name}_passed))" for name in delta_cols
    }
    return aggregate(
        cumulative.filter("side IS NOT NULL"), ["node_id", "low", "high"], integrals
    )


def with_covered_length(intervals: DataFrame, coverage: DataFrame) -> DataFrame:
    """Return each distinct ``node_id``, ``low`` and ``high`` with the length covered by the node's ``coverage``."""
    deltas = merge_overlapping(coverage, ["node_id"]).selectExpr(
        "node_id", "stack(2, low, 1, high, -1) AS (at, covered)"
    )
    return _integrate_steps(intervals, deltas, ["covered"])


def with_overlap_lengths(intervals: DataFrame, reference: DataFrame) -> DataFrame:
    """Compute each interval's total (``held``) and exclusive (``held_alone``) overlap with its node's ``reference``.

    The ``reference`` intervals must be disjoint, and ``intervals`` must be distinct and non-empty. Each row
    represents ``n`` identical intervals, so it has no exclusive overlap when ``n > 1``.
    """
    interval_deltas = intervals.selectExpr(
        "node_id", "stack(2, low, n, high, -n) AS (at, claims)", "0 AS rise"
    )
    reference_deltas = reference.selectExpr(
        "node_id", "0L AS claims", "stack(2, low, 1, high, -1) AS (at, rise)"
    )
    deltas = aggregate(
        interval_deltas.unionByName(reference_deltas),
        ["node_id", "at"],
        {"claims": "sum(claims)", "rise": "sum(rise)"},
    )
    deltas, (n_rows,) = store_with_metrics(deltas, "count(*)")
    cumulative = with_running_aggregates(
        deltas,
        ["node_id"],
        ["at"],
        {"depth": F.col("claims"), "height": F.col("rise")},
        n_rows=n_rows,
    )
    exclusive_delta = (
        "height * int(depth = 1) - (height - rise) * int(depth - claims = 1)"
    )
    overlap_deltas = cumulative.selectExpr(
        "node_id", "at", "rise AS held", f"{exclusive_delta} AS held_alone"
    )
    return _integrate_steps(intervals, overlap_deltas, ["held", "held_alone"])


def join_points_to_intervals(intervals: DataFrame, points: DataFrame) -> DataFrame:
    """Join each node's intervals to its points on ``low <= at < high``, returning ``interval`` and ``point`` structs.

    Points must be distinct. A single sweep indexes each node's points and finds the index range of each interval,
    so the cost scales with the number of matches rather than with interval length.
    """
    non_empty = intervals.filter("low < high")
    endpoints = non_empty.selectExpr(
        "node_id", "struct(*) AS interval", "explode(array(low, high)) AS at", "0 AS n"
    )
    point_rows = points.selectExpr("node_id", "struct(*) AS point", "at", "1 AS n")
    sweep_points, (n_rows,) = store_with_metrics(
        point_rows.unionByName(endpoints, allowMissingColumns=True), "count(*)"
    )
    indexed = materialize(
        with_running_aggregates(
            sweep_points, ["node_id"], ["at", "n"], {"place": F.col("n")}, n_rows=n_rows
        )
    )
    index_ranges = aggregate(
        indexed.filter("n = 0"),
        ["node_id", "interval"],
        {"first": "min(place) + 1", "last": "max(place)"},
    )
    chunk_size = task_rows(intervals.sparkSession)
    chunks = index_ranges.filter("first <= last").withColumn(
        "first", F.expr(f"explode(sequence(first, last, {chunk_size}))")
    )
    partitioned = chunks.repartition(
        shuffle_partitions(intervals.sparkSession), "interval", "first"
    )
    indices = partitioned.withColumn(
        "place",
        F.expr(f"explode(sequence(first, least(last, first + {chunk_size - 1})))"),
    )
    return indices.join(
        indexed.filter("n = 1").drop("interval"), ["node_id", "place"]
    ).select("interval", "point")


def with_event_stats(intervals: DataFrame, events: DataFrame) -> DataFrame:
    """Count the node's events in each ``[low, high)`` interval and find the earliest one.

    Events have a numeric position ``at``, and the intervals must be distinct rows. Adds ``n_events`` and
    ``first_event`` (null if there are no events). A reverse sweep counts the events at or after each endpoint,
    and an interval's count is the difference between its two endpoints.
    """
    event_counts = aggregate(events, ["node_id", "at"], {"n": "count(*)"}).selectExpr(
        "*", "0 AS side"
    )
    endpoints = intervals.selectExpr(
        "node_id",
        "struct(*) AS source",
        "stack(2, low, 1, high, -1) AS (at, side)",
        "0L AS n",
    )
    sweep_points = endpoints.unionByName(
        event_counts, allowMissingColumns=True
    ).selectExpr("*", "-at AS backwards", "if(side = 0, NULL, xxhash64(source)) AS tie")
    cumulative = with_running_aggregates(
        materialize(sweep_points),
        ["node_id"],
        ["backwards", "tie"],
        sums={"later": F.col("n")},
        minima={"next_event": F.expr("if(side = 0, at, NULL)")},
    )
    event_stats = aggregate(
        cumulative.filter("side != 0"),
        ["source"],
        {
            "n_events": "greatest(sum(side * later), 0)",
            "next_event": "min(next_event) FILTER (WHERE side = 1)",
        },
    )
    return event_stats.selectExpr(
        "source.*", "n_events", "if(n_events > 0, next_event, NULL) AS first_event"
    )
