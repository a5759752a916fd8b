"""Audit of how each outage ticket affects the training labels."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast import storage
from faultcast.functions.sql import aggregate
from faultcast.functions.times import read_time
from faultcast.operators.blocks import sampled_blocks, blocks_to_ranges
from faultcast.operators.grid import DEFAULT_GRID, WindowGrid, ranges_to_intervals
from faultcast.operators.intervals import with_overlap_lengths
from faultcast.operators.joins import Lookup, replicate_rows
from faultcast.sources.versions import publish_json

# Ticket statuses in priority order: each ticket gets the first one whose condition matches.
STATUSES = {
    "bad_time": "low IS NULL OR high IS NULL",
    "no_node": "node_id IS NULL",
    "unknown_node": "node_windows IS NULL",
    "no_window": "n_windows = 0",
    "used": "true",
}
REPORT_FILE = "ticket_audit.json"

_TICKET_KEY = ["node_id", "start_ts", "end_ts"]
_RANGE_KEY = ["node_id", "low", "high"]

logger = logging.getLogger(__name__)


def _deduplicate_tickets(tickets: DataFrame, grid: WindowGrid) -> DataFrame:
    """Deduplicate tickets, adding the occurrence count ``n`` and the overlapping window range ``[low, high)``."""
    deduped = aggregate(tickets, _TICKET_KEY, {"n": "count(*)"})
    parsed = deduped.withColumns(
        {"start": read_time(deduped, "start_ts"), "stop": read_time(deduped, "end_ts")}
    )
    ranges = grid.overlapping(parsed, "start", "stop")
    return ranges.selectExpr(
        *_TICKET_KEY, "n", "first_window AS low", "last_window + 1 AS high"
    )


def audit_tickets(
    samples: DataFrame,
    tickets: DataFrame,
    reports: str,
    grid: WindowGrid = DEFAULT_GRID,
) -> DataFrame:
    """Return each raw ticket with its ``status`` and the number of dataset windows it labels as crises.

    ``n_sole`` counts the windows that no other ticket labels, so it is 0 for duplicate tickets. ``node_share``
    is the fraction of the node's windows that the ticket labels, which helps detect tickets that were never closed.
    Also writes the ticket count per status to ``reports``, and warns if fewer than half of the tickets are used.
    """
    deduped = storage.materialize(_deduplicate_tickets(tickets, grid))
    blocks = storage.materialize(sampled_blocks(samples, grid))
    ranges = aggregate(
        deduped.filter("node_id IS NOT NULL AND low < high"),
        _RANGE_KEY,
        {"n": "sum(n)"},
    )
    overlaps = with_overlap_lengths(
        ranges, ranges_to_intervals(blocks_to_ranges(blocks))
    )

    combined = blocks.select("node_id", "windows").unionByName(
        deduped.select("node_id"), allowMissingColumns=True
    )
    node_aggs = {
        "node_windows": "sum(bit_count(windows))",
        "n_rows": "count_if(windows IS NULL)",
    }
    node_lookup = Lookup.of(
        aggregate(combined, ["node_id"], node_aggs).filter("n_rows > 0"), ["node_id"]
    )
    counts = {
        "n_windows": F.expr("coalesce(held, 0L)"),
        "n_sole": F.expr("coalesce(held_alone, 0L)"),
    }
    cases = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in STATUSES.items()
    )
    audited = (
        node_lookup.attached(deduped)
        .join(overlaps, _RANGE_KEY, "left")
        .withColumns(counts)
        .selectExpr(
            *_TICKET_KEY,
            f"CASE {cases} END AS status",
            *counts,
            "try_divide(n_windows, node_windows) AS node_share",
            "n",
        )
    )

    totals = [f"coalesce(sum(if(status = '{name}', n, 0)), 0)" for name in STATUSES]
    audited, (max_copies, *totals) = storage.store_with_metrics(
        audited, "coalesce(max(n), 1)", *totals
    )
    status_counts = dict(zip(STATUSES, totals, strict=True))
    publish_json(samples.sparkSession, f"{reports}/{REPORT_FILE}", status_counts)
    if status_counts["used"] < sum(totals) / 2:
        logger.warning(
            "only %d of %d tickets label a window: %s",
            status_counts["used"],
            sum(totals),
            status_counts,
        )
    return replicate_rows(audited, _TICKET_KEY, "n", max_copies)
