import gzip

import numpy as np
import pytest

from faultcast.schema import METRICS
from faultcast.session import create_local_df
from faultcast.sources.files import (
    read_lines,
    read_raw_csv,
    read_table,
    with_file_order,
    write_table,
)
from faultcast.sources.flows import first_records, parse_flows
from faultcast.sources.syslog import critical_events, parse_syslog
from faultcast.sources.telemetry import clean_telemetry
from tests import odd_tables
from tests.compare import assert_same_rows
from tests.odd_tables import at, make_flow_line, make_log_line


@pytest.mark.parametrize("name", ["rows.csv", "rows.parquet", "rows.txt"])
def test_write_table_round_trips_and_overwrites(spark, tmp_path, name):
    node_ids = [
        *odd_tables.EDGE_CASE_IDS,
        None,
        " padded\t",
        "#hash",
        '"',
        "null",
        "carriage\rreturn",
        "ends in \\",
    ]
    rows = [
        (node_id, at(i + 1e-6), 0.1 + i / 3e7, i % 2 == 0)
        for i, node_id in enumerate(node_ids)
    ]
    expected_df = create_local_df(
        spark, rows, "node_id string, ts timestamp, value double, flag boolean"
    )
    path = str(tmp_path / "new" / "folder" / name)
    write_table(expected_df.limit(1), path)
    write_table(expected_df, path)
    actual_df = read_table(spark, path, expected_df.schema)
    assert_same_rows(actual_df, expected_df)
    assert sorted(row.value for row in actual_df.collect()) == [row[2] for row in rows]


@pytest.mark.parametrize(
    ("target", "files"),
    [
        ("feed.csv", ["feed.csv"]),
        ("checkout", ["checkout/.git/HEAD"]),
        (
            "theirs.parquet",
            ["theirs.parquet/_SUCCESS", "theirs.parquet/part-00000.parquet"],
        ),
        ("run[1]", ["run[1]/notes.txt"]),
    ],
)
def test_write_table_does_not_overwrite_unmanaged_files(spark, tmp_path, target, files):
    for name in files:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("kept")
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(tmp_path / target))
    assert all((tmp_path / name).read_text() == "kept" for name in files)


def test_write_table_overwrites_partial_output_but_rejects_table_with_extra_files(
    spark, tmp_path
):
    (tmp_path / "_temporary" / "0").mkdir(parents=True)
    write_table(spark.range(1), str(tmp_path))
    (tmp_path / "notes.txt").write_text("kept")
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_write_table_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_read_raw_csv_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_raw_csv(spark, str(tmp_path)).collect()


def test_line_order_is_preserved_across_splits_and_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 300)
    session.conf.set("spark.faultcast.taskRows", 50)
    (tmp_path / "a.txt.gz").write_bytes(
        gzip.compress("".join(f"{n}\n" for n in range(1, 20)).encode())
    )
    (tmp_path / "b.txt").write_text("".join(f"{n}\n" for n in range(20, 600)))
    lines = with_file_order(read_lines(session, str(tmp_path)), "line_no").collect()
    assert len(lines) == 599 and all(
        int(line.raw_line) == line.line_no for line in lines
    )


def test_clean_telemetry_reports_missing_columns_in_sorted_order(spark):
    raw_df = create_local_df(
        spark,
        [],
        "ts string, throughput_mbps double, latency_ms double, packet_loss_pct double",
    )
    with pytest.raises(ValueError, match="cpu_pct, if_errors, mem_pct, node_id$"):
        clean_telemetry(raw_df)


def test_clean_telemetry_accepts_epoch_timestamp_column(spark):
    raw_df = spark.range(2).selectExpr(
        "if(id = 0, 1700000000500, NULL) AS timestamp",
        "'a' AS node_id",
        "'kept' AS extra",
        *[f"1 AS {metric}" for metric in METRICS],
    )
    (row,) = (
        clean_telemetry(raw_df)
        .selectExpr("unix_millis(ts)", "extra", "cpu_pct")
        .collect()
    )
    assert row == (1_700_000_000_500, "kept", 1.0)


def test_parse_flows_preserves_raw_field_values(spark):
    lines = [
        make_flow_line(0, "", "From-BOTNET", size="12k"),
        make_flow_line(0, "10.0.0.1", "web # botnet"),
        "StartTime,Dur",
    ]
    first, second = sorted(
        parse_flows(spark.createDataFrame(odd_tables.make_lines_table(lines))).collect()
    )
    assert (first.src_addr, first.src_port, first.direction) == (None, "0x50", " ->")
    assert (first.tot_bytes, first.is_botnet) == (0, 1)
    assert (second.flow_label, second.tot_bytes, second.is_botnet) == ("web ", 100, 0)


@pytest.mark.parametrize("limit", [1, 700, 19_999, 50_000])
def test_first_records_skips_blank_lines_and_comments(tight, limit):
    lines_df = tight.range(30_000).selectExpr(
        "id * 2 AS line_no", "if(id % 3 = 0, ' # note', 'x') AS raw_line"
    )
    records = sorted(
        first_records(lines_df.repartition(4), limit)
        .select("record_no", "line_no")
        .collect()
    )
    assert records == list(
        enumerate([2 * n for n in range(30_000) if n % 3][:limit], start=1)
    )


def test_critical_events_use_first_keyword_match_and_require_single_spacing(spark):
    expected_event_types = {
        'uplink downed, "BGP DOWN"': "LINK DOWN",
        "bgp  down, then LINK DOWN": "BGP  DOWN",
        "BGP session down": "OTHER",
        "": "OTHER",
        "über last: congestion": "CONGESTION",
    }
    events_df = parse_syslog(
        spark.createDataFrame(
            odd_tables.make_lines_table(
                [
                    make_log_line(0, "a", message, "err")
                    for message in expected_event_types
                ]
            )
        )
    )
    assert {
        row.message: row.event_type for row in events_df.collect()
    } == expected_event_types
    assert sorted(row.event_type for row in critical_events(events_df).collect()) == [
        "CONGESTION",
        "LINK DOWN",
    ]
