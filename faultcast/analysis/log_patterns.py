"""Syslog message pattern extraction, and each pattern's association with outages."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultcast.functions.sql import aggregate
from faultcast.functions.times import MINUTE
from faultcast.operators.ordering import with_running_aggregates
from faultcast.sources.syslog import is_critical
from faultcast.storage import store_with_metrics

WILDCARD = "<*>"

_WORD_WITH_DIGIT = r"[^ 0-9]*+[0-9][^ ]*+"


def extract_log_pattern(column: str = "message") -> Column:
    """Normalize whitespace, lowercase ASCII letters and replace each run of words containing digits with ``<*>``."""
    text = F.translate(
        F.trim(F.regexp_replace(column, r"\s+", " ")),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    return F.regexp_replace(
        text, f"(?<![^ ]){_WORD_WITH_DIGIT}(?: {_WORD_WITH_DIGIT})*+", WILDCARD
    )


def compute_pattern_lift(
    events: DataFrame, outages: DataFrame, lead_minutes: int = 5
) -> DataFrame:
    """Count each pattern's events, nodes, critical events, and events during or shortly before outages.

    An event counts as before an outage only if it is not during one. ``lift`` is the pattern's share of events during
    or before outages, divided by that share for all events. High lift with no critical events suggests a failure
    signal that the labels miss. Uses one sweep-line pass per node, regardless of how many tickets overlap.
    """
    pattern_events = events.withColumns(
        {"at": F.unix_micros("ts"), "pattern": extract_log_pattern()}
    )
    counts = pattern_events.groupBy("node_id", "at", "pattern").agg(
        F.count("*").alias("n"), F.count_if(is_critical()).alias("n_critical")
    )
    start = "unix_micros(start_ts)"
    nonempty = "int(start_ts < end_ts)"
    bounds = f"{start} - {lead_minutes * MINUTE}, 1, 0, {start}, -1, {nonempty}, unix_micros(end_ts), 0, -{nonempty}"
    changes = outages.selectExpr(
        "node_id", f"stack(3, {bounds}) AS (at, nearing, lasting)"
    )
    deltas = aggregate(
        changes,
        ["node_id", "at"],
        {"nearing": "sum(nearing)", "lasting": "sum(lasting)"},
    )
    # Delta rows have a null pattern, so they sort before events with the same timestamp.
    timeline, (n_rows,) = store_with_metrics(
        counts.unionByName(deltas, allowMissingColumns=True).fillna(0), "count(*)"
    )
    sums = {"n_near": F.col("nearing"), "n_open": F.col("lasting")}
    cumulative = with_running_aggregates(
        timeline, ["node_id"], ["at", "pattern"], sums, n_rows=n_rows
    ).filter("n > 0")
    aggs = {
        "n_events": "sum(n)",
        "n_nodes": "count(DISTINCT node_id)",
        "n_critical": "sum(n_critical)",
        "n_during": "sum(if(n_open > 0, n, 0))",
        "n_before": "sum(if(n_open = 0 AND n_near > 0, n, 0))",
    }
    patterns = aggregate(cumulative, ["pattern"], aggs)
    patterns, (n_events, n_near_outage) = store_with_metrics(
        patterns, "sum(n_events)", "sum(n_during + n_before)"
    )
    base_rate = F.lit(n_near_outage / n_events if n_near_outage else None).cast(
        "double"
    )
    return patterns.withColumn(
        "lift", F.expr("(n_during + n_before) / n_events") / base_rate
    )
