"""Normalize telemetry to a node ID, a timestamp and six metrics per poll."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.functions.numbers import number
from faultcast.functions.sql import with_column_evaluated_once
from faultcast.functions.times import read_time
from faultcast.schema import METRICS

REQUIRED_COLUMNS = ("node_id", "ts", *METRICS)


def validate_columns(raw: DataFrame) -> DataFrame:
    """Check that an export has the required columns, renaming ``timestamp`` to ``ts`` if needed."""
    if "ts" not in raw.columns:
        raw = raw.withColumnRenamed("timestamp", "ts")
    missing_columns = sorted(set(REQUIRED_COLUMNS) - set(raw.columns))
    if missing_columns:
        raise ValueError(
            f"telemetry lacks required columns: {', '.join(missing_columns)}"
        )
    return raw


def cast_telemetry(raw: DataFrame, formats: Sequence[str] | None = None) -> DataFrame:
    """Cast ``ts`` to a timestamp and the metrics to finite doubles, keeping all rows. Invalid values become null."""
    metrics = {name: number(raw, name) for name in METRICS if name in raw.columns}
    return with_column_evaluated_once(
        raw.withColumns(metrics), "ts", read_time(raw, "ts", formats)
    )


def clean_telemetry(raw: DataFrame) -> DataFrame:
    """Validate and cast an export, dropping rows without a valid timestamp.

    Extra columns, rows with a null ``node_id`` and duplicate rows are all preserved.
    """
    return cast_telemetry(validate_columns(raw)).filter("ts IS NOT NULL")


def samples_of(telemetry: DataFrame, formats: Sequence[str] | None = None) -> DataFrame:
    """Return the *samples* in landed or cleaned telemetry: typed rows with a non-null ``node_id`` and ``ts``."""
    return cast_telemetry(telemetry, formats).filter(
        "node_id IS NOT NULL AND ts IS NOT NULL"
    )


def with_reject_reason(raw: DataFrame) -> DataFrame:
    """Add a ``reason`` column with each row's reject reason, or null for a valid sample."""
    reason = F.when(read_time(raw, "ts").isNull(), "bad_time").when(
        F.isnull("node_id"), "no_node"
    )
    return raw.withColumn("reason", reason)
