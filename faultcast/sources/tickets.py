"""Parse outage tickets: a node ID, the reported start and end times, and a cause."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultcast.functions.sql import with_column_evaluated_once
from faultcast.functions.times import read_time

SCHEMA = "node_id string, start_ts string, end_ts string, cause string"


def outages_of(tickets: DataFrame, formats: Sequence[str] | None = None) -> DataFrame:
    """Parse the start and end timestamps, keeping tickets that have both and a ``node_id``.

    A missing end time is not treated as an ongoing outage, and reversed intervals are left unchanged.
    """
    for name in ("start_ts", "end_ts"):
        tickets = with_column_evaluated_once(
            tickets, name, read_time(tickets, name, formats)
        )
    return tickets.filter(
        "node_id IS NOT NULL AND start_ts IS NOT NULL AND end_ts IS NOT NULL"
    )


def reject_reason(tickets: DataFrame) -> Column:
    """Return an expression for each ticket's reject reason, which is null for a valid outage."""
    has_invalid_timestamp = (
        read_time(tickets, "start_ts").isNull() | read_time(tickets, "end_ts").isNull()
    )
    return F.when(has_invalid_timestamp, "bad_time").when(
        F.isnull("node_id"), "no_node"
    )


def with_reject_reason(tickets: DataFrame) -> DataFrame:
    return tickets.withColumn("reason", reject_reason(tickets))
