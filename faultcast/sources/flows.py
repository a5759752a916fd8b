"""Parse labelled flow captures: one comma-separated record per line, without quoting."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.functions.numbers import number
from faultcast.functions.sql import with_column_evaluated_once
from faultcast.functions.times import read_time
from faultcast.operators.ordering import with_row_number

# The fields of a record, in order.
FIELDS = (
    "start_time",
    "dur",
    "proto",
    "src_addr",
    "src_port",
    "direction",
    "dst_addr",
    "dst_port",
    "conn_state",
    "src_tos",
    "dst_tos",
    "tot_pkts",
    "tot_bytes",
    "src_bytes",
    "flow_label",
)
_NUMERIC_FIELDS = ("dur", "tot_pkts", "tot_bytes", "src_bytes")

_LINE_WITHOUT_COMMENT = "substring_index(raw_line, '#', 1)"
_IS_RECORD = rf"{_LINE_WITHOUT_COMMENT} RLIKE r'\S'"


def parse_flows(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line`` into typed fields and ``is_botnet``, dropping lines without a valid start time.

    This also drops headers, comments and blank lines. Empty and missing fields are null, except for numeric
    fields, which default to 0. Ports remain strings because captures write some of them in hexadecimal.
    """
    fields = lines.selectExpr(
        "* EXCEPT (raw_line)", f"split({_LINE_WITHOUT_COMMENT}, ',') AS _parts"
    ).selectExpr(
        "* EXCEPT (_parts)",
        *[f"nullif(get(_parts, {i}), '') AS {name}" for i, name in enumerate(FIELDS)],
    )
    return flows_of(fields)


def flows_of(fields: DataFrame, formats: Sequence[str] | None = None) -> DataFrame:
    """Keep records with a valid ``start_time``, casting numeric fields and deriving ``is_botnet`` where available."""
    typed_columns = {
        name: F.coalesce(number(fields, name), F.lit(0.0))
        for name in _NUMERIC_FIELDS
        if name in fields.columns
    }
    if "flow_label" in fields.columns:
        typed_columns["is_botnet"] = F.expr("if(flow_label RLIKE '(?i)botnet', 1, 0)")
    parsed_df = with_column_evaluated_once(
        fields, "start_time", read_time(fields, "start_time", formats)
    )
    return parsed_df.filter("start_time IS NOT NULL").withColumns(typed_columns)


def first_records(lines: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` non-blank, non-comment lines by ``line_no``, numbered as ``record_no``.

    An approximate percentile gives a safe upper bound on ``line_no``, so that only the start of a large capture
    has to be numbered.
    """
    records_df = lines.filter(_IS_RECORD)
    n_records = records_df.count()
    accuracy = 10_000
    quantile = (limit + 1) / max(n_records, 1) + 2 / accuracy
    if quantile < 1:
        (upper_bound,) = records_df.agg(
            F.percentile_approx("line_no", quantile, accuracy)
        ).first()
        # percentile_approx uses doubles, which may have rounded a very large line number down.
        records_df = records_df.filter(
            f"line_no <= {int(math.nextafter(upper_bound, math.inf))}"
        )
    return with_row_number(records_df, ["line_no"], "record_no").filter(
        F.col("record_no") <= limit
    )


def with_reject_reason(lines: DataFrame) -> DataFrame:
    """Add a ``reason`` column with each line's reject reason, or null for a valid flow."""
    extracted_df = lines.withColumn(
        "start_time", F.expr(f"substring_index({_LINE_WITHOUT_COMMENT}, ',', 1)")
    )
    reason = F.when(~F.expr(_IS_RECORD), "blank").when(
        read_time(extracted_df, "start_time").isNull(), "bad_time"
    )
    return extracted_df.withColumn("reason", reason).drop("start_time")
