"""Parse device log lines of the form ``TIME node=NODE severity=LEVEL msg="MESSAGE"``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultcast.functions.sql import with_column_evaluated_once
from faultcast.functions.times import read_time

# Phrases that identify a failure, and the severities at which a failure is considered critical.
FAILURE_TYPES = (
    "BGP DOWN",
    "BGP CLEAR",
    "LINK DOWN",
    "PORT FLAP",
    "OSPF DOWN",
    "CONGESTION",
    "CPU SPIKE",
)
CRITICAL_SEVERITIES = ("CRIT", "ERR", "ERROR")

_PREFIX_PATTERN = r"\A\s*(\S+)\s+node=(\S+)\s+severity=(\S+)"
_LINE_PATTERN = _PREFIX_PATTERN + r'\s+msg="((?s:.*))"\s*\z'
_FAILURE_PATTERN = "|".join(phrase.replace(" ", r"\s+") for phrase in FAILURE_TYPES)


def _with_timestamp(lines: DataFrame) -> DataFrame:
    """Add a ``ts`` column with the parsed timestamp of each well-formed line."""
    extracted_df = lines.withColumn(
        "ts", F.regexp_extract("raw_line", _LINE_PATTERN, 1)
    )
    return with_column_evaluated_once(extracted_df, "ts", read_time(extracted_df, "ts"))


def parse_syslog(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line`` into fields, keeping only well-formed lines with a valid timestamp.

    ``event_type`` is the message's first failure phrase, upper-cased with its whitespace preserved, or OTHER.
    """
    valid_df = _with_timestamp(lines).filter("ts IS NOT NULL")
    fields = {
        "node_id": F.regexp_extract("raw_line", _PREFIX_PATTERN, 2),
        "severity": F.upper(F.regexp_extract("raw_line", _PREFIX_PATTERN, 3)),
        "message": F.regexp_extract("raw_line", _LINE_PATTERN, 4),
    }
    events_df = valid_df.withColumns(fields).withColumn(
        "event_type", F.regexp_extract(F.upper("message"), _FAILURE_PATTERN, 0)
    )
    return events_df.replace("", "OTHER", "event_type").drop("raw_line")


def is_critical() -> Column:
    """Return a predicate for failure events with a critical severity. Only single-spaced failure phrases match."""
    return F.col("severity").isin(*CRITICAL_SEVERITIES) & F.col("event_type").isin(
        *FAILURE_TYPES
    )


def critical_events(events_df: DataFrame) -> DataFrame:
    return events_df.filter(is_critical())


def with_reject_reason(lines: DataFrame) -> DataFrame:
    """Add a ``reason`` column with each line's reject reason, or null for a valid event."""
    line = F.col("raw_line")
    reason = (
        F.when(~line.rlike(r"\S"), "blank")
        .when(~line.rlike(_LINE_PATTERN), "malformed")
        .when(F.isnull("ts"), "bad_time")
    )
    return _with_timestamp(lines).withColumn("reason", reason).drop("ts")
