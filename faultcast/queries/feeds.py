"""Queries that parse, validate and normalize the raw feeds."""

from pyspark.sql import DataFrame, SparkSession

from faultcast.analysis.feeds import summarize_quality_by_node
from faultcast.functions.numbers import number
from faultcast.functions.sql import aggregate_to_rows
from faultcast.functions.times import parse_epoch_columns
from faultcast.operators.quantiles import Quantile
from faultcast.operators.scaling import HIGH_LEVEL, LOW_LEVEL, robustly_scaled
from faultcast.plans.ingest import LANDED_TABLES, quarantine
from faultcast.sources import flows
from faultcast.sources.devices import DeviceColumns, throughput_per_second
from faultcast.sources.landed import LandedTables
from faultcast.sources.telemetry import clean_telemetry
from faultcast.storage import new_work_folder

TRIAL_RECORDS = 200_000


def telemetry_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Return telemetry rows with a valid timestamp, converted to UTC, and non-finite metrics set to null."""
    return clean_telemetry(LandedTables(spark, folder).read("telemetry"))


def flows_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the flow capture into typed records and flag those labelled as botnet traffic."""
    return (
        LandedTables(spark, folder)
        .flows()
        .selectExpr("line_no", *flows.FIELDS, "is_botnet")
    )


def flows_first_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the flow capture's first 200,000 records, by file order, for a trial run."""
    records = flows.first_records(
        LandedTables(spark, folder).read("flow_lines"), TRIAL_RECORDS
    )
    return flows.parse_flows(records).select(
        "line_no", "record_no", "start_time", "src_addr", "tot_bytes", "is_botnet"
    )


def syslog_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse syslog lines into events with a severity and a failure type extracted from the message."""
    return (
        LandedTables(spark, folder)
        .events()
        .select("line_no", "ts", "node_id", "severity", "message", "event_type")
    )


def ingest_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine raw rows that no downstream job can use, and count them by source and reason."""
    tables = LandedTables(spark, folder)
    raw_by_source = {
        source: tables.read(name)
        for source, name in LANDED_TABLES.items()
        if source != "sites"
    }
    return quarantine(spark, raw_by_source, new_work_folder(spark, "quarantine"))


def telemetry_quality_by_node(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize telemetry quality per node: invalid timestamps, duplicates, incomplete rows and ingestion delay."""
    return summarize_quality_by_node(LandedTables(spark, folder).read("telemetry"))


def epoch_unit_infer(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the device export's four epoch columns to UTC, inferring each column's unit from its maximum."""
    device_export = LandedTables(spark, folder).read("device_export")
    column_mapping = {
        "collect_time": "collect_ts",
        "boot_time": "boot_ts",
        "sent_epoch": "sent_ts",
        "stored_epoch": "stored_ts",
    }
    timestamp_cols = dict(
        zip(
            column_mapping.values(),
            parse_epoch_columns(device_export, *column_mapping),
            strict=True,
        )
    )
    return device_export.withColumns(timestamp_cols).select("row_no", *timestamp_cols)


def robust_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Scale five device metrics to [0, 100] using each column's 1st and 99th percentiles."""
    device_export = LandedTables(spark, folder).read("device_export")
    source_cols = {
        "cpu_scaled": "cpu_load",
        "mem_scaled": "mem_used_kb",
        "rtt_scaled": "rtt_us",
        "drops_scaled": "in_drops",
        "crc_scaled": "crc_count",
    }
    readings = device_export.select(
        "row_no",
        *[
            number(device_export, source).alias(name)
            for name, source in source_cols.items()
        ],
    )
    return robustly_scaled(readings, list(source_cols))


def approx_scale_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate scaling bounds for the device export's gauges in a single scan, with at most 0.01% rank error."""
    device_export = LandedTables(spark, folder).read("device_export")
    gauge_cols = list(DeviceColumns.detect(device_export.columns).gauges.values())
    bound_exprs = [
        {
            "column_name": f"'{name}'",
            "n_values": f"count({name})",
            "lo": Quantile(name, LOW_LEVEL).estimate(),
            "hi": Quantile(name, HIGH_LEVEL).estimate(),
        }
        for name in gauge_cols
    ]
    return aggregate_to_rows(
        device_export.withColumns(
            {name: number(device_export, name) for name in gauge_cols}
        ),
        bound_exprs,
    )


def counter_rate_per_second(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-second throughput for each poll, handling late-arriving rows and counter resets."""
    return throughput_per_second(LandedTables(spark, folder).read("device_export"))
