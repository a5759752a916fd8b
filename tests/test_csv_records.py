"""Tests for parallel reads of CSV files that Spark cannot split, using Python's ``csv`` module as the reference."""

import csv
import gzip
import io
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from faultcast.session import BROADCAST_ROWS
from faultcast.sources import csv_records
from faultcast.sources.files import read_raw_csv, read_table, write_table

NOTES = [
    "plain",
    "two\nlines",
    'said "no",\r\n"never"',
    "\n\n",
    '"',
    "a,b",
    "über\rall",
    '1,"x"\n' * 300,
]


@pytest.fixture
def small_splits(spark, monkeypatch):
    monkeypatch.setattr(csv_records, "_CHUNK_BYTES", 700)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 16_000)
    return session


def format_csv(rows: list[list], line_terminator: str = "\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(rows)
    return buffer.getvalue()


def parse_csv(text: str) -> list[tuple]:
    return [tuple(row) for row in csv.reader(io.StringIO(text, newline="")) if row]


def collect_with_max_task_size(df) -> tuple[list[tuple], int]:
    """Return the rows sorted by their last column, and the row count of the largest partition."""
    rows = sorted(
        df.select("*", F.spark_partition_id()).collect(), key=lambda row: row[-2]
    )
    return [row[:-1] for row in rows], np.bincount([row[-1] for row in rows]).max()


@given(st.text('",\n\rx', max_size=40), st.booleans())
def test_chunk_record_boundaries_match_sequential_reader(text, starts_in_quotes):
    text, prefix = text + "\n", '"' * starts_in_quotes
    scan = list(
        csv_records._scan_record_boundaries(
            np.frombuffer(text.encode(), np.uint8), quoted_breaks=True
        )
    )[starts_in_quotes]
    records = [
        text[start:end] for start, end in zip(scan["starts"], scan["ends"], strict=True)
    ]
    complete_records = [prefix * (i == 0) + record for i, record in enumerate(records)]
    assert [parse_csv(record) for record in complete_records] == [
        [row] for row in parse_csv(prefix + text)
    ]
    assert scan["n_begun"] == len(records) - starts_in_quotes


def test_reads_multiline_csv_in_parallel(small_splits, tmp_path):
    rng = random.Random(1)
    rows = [
        [f"n{n}", rng.choices(NOTES, [9, 9, 9, 3, 3, 3, 3, 0.4])[0], str(n)]
        for n in range(1500)
    ]
    large_csv = (
        format_csv([["node", "note", "n"], *rows], "\r\n")
        + '\nrack,19" wide,5\n  \nlast,"no\nend",6'
    )
    small_csv = format_csv([["NODE", "note", "n"], ["other", "file\n", "7"]])
    (tmp_path / "a.csv").write_bytes(b"\xef\xbb\xbf" + large_csv.encode())
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(small_csv.encode()))
    actual, max_task_rows = collect_with_max_task_size(
        read_raw_csv(small_splits, str(tmp_path), multiline=True, number_as="row_no")
    )
    expected = [
        row
        for row in parse_csv(large_csv)[1:] + parse_csv(small_csv)[1:]
        if len(row) > 1
    ]
    assert actual == [(*row, row_no) for row_no, row in enumerate(expected, 1)]
    assert max_task_rows < len(actual) / 3

    inferred_df = read_table(small_splits, f"{tmp_path}/b.csv.gz")
    assert inferred_df.collect() == [
        ("other", "file\n", 7)
    ] and inferred_df.columns == ["NODE", "note", "n"]


def test_parses_single_gzip_file_in_parallel_preserving_row_order(
    small_splits, tmp_path
):
    rows = [(f"r{n * n % 1009}", f"{n * 7919 % 10007}") for n in range(6000)]
    (tmp_path / "export.csv.gz").write_bytes(gzip.compress(format_csv(rows).encode()))
    actual, max_task_rows = collect_with_max_task_size(
        read_raw_csv(small_splits, str(tmp_path), ["a.b", "n"], number_as="row_no")
    )
    assert actual == [(*row, row_no) for row_no, row in enumerate(rows, 1)]
    assert max_task_rows < len(actual) / 3


def test_files_without_quoted_newlines_use_native_csv_reader(spark, tmp_path):
    (tmp_path / "plain.csv").write_text('a,b\n"x,""y""",19" rack\n')
    write_table(spark.range(3), f"{tmp_path}/own.csv")
    raw_df = read_raw_csv(spark, f"{tmp_path}/plain.csv", multiline=True)
    for df in (raw_df, read_table(spark, f"{tmp_path}/own.csv")):
        assert (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .startswith("FileScan csv")
        )


def test_rejects_mismatched_headers_and_unterminated_quotes(spark, tmp_path):
    (tmp_path / "1.csv").write_text('a,b\n1,"x\ny"\n')
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_raw_csv(spark, str(tmp_path), multiline=True).collect()
    (tmp_path / "2.csv").write_text('a,b\n2,"cut\n3,4\n')
    with pytest.raises(ValueError, match="2.csv ends inside a quoted value"):
        read_raw_csv(spark, str(tmp_path), multiline=True)


def test_preserves_partition_columns(spark, tmp_path):
    (tmp_path / "site=west").mkdir()
    (tmp_path / "site=west" / "1.csv").write_text('note\n"x\ny"\n')
    assert read_table(spark, str(tmp_path)).collect() == [("x\ny", "west")]


@pytest.mark.parametrize("broadcast_rows", [100, 2])
def test_reads_hive_partitioned_files_in_parallel(
    small_splits, tmp_path, broadcast_rows
):
    small_splits.conf.set(BROADCAST_ROWS, broadcast_rows)
    # The test data is only a few kilobytes, so scale down the shuffle partitions as well as the input splits.
    small_splits.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", 100)
    partitions = {
        "007": ("007", 1500),
        "__HIVE_DEFAULT_PARTITION__": (None, 3),
        "a%2Fb c": ("a/b c", 5),
    }
    expected = []
    for name, (site, n_rows) in partitions.items():
        rows, partition_dir = [
            (NOTES[n % 7], str(n)) for n in range(n_rows)
        ], tmp_path / f"site={name}" / "rack=01"
        partition_dir.mkdir(parents=True)
        (partition_dir / "1.csv").write_bytes(
            format_csv([("note", "a.b"), *rows]).encode()
        )
        expected += [(*row, site, "01") for row in rows]
    df = read_raw_csv(small_splits, str(tmp_path), multiline=True, number_as="row_no")
    actual, max_task_rows = collect_with_max_task_size(df)
    assert df.columns == ["note", "a.b", "site", "rack", "row_no"]
    assert actual == [(*row, row_no) for row_no, row in enumerate(expected, 1)]
    assert max_task_rows < len(actual) / 3


def test_partition_column_overrides_data_column_with_same_name(spark, tmp_path):
    (tmp_path / "rack=7").mkdir()
    (tmp_path / "rack=7" / "1.csv").write_text('rack,note,n\nseven,"x\ny",2\n')
    df = read_table(spark, str(tmp_path))
    native_reader = spark.read.options(multiLine=True, inferSchema=True)
    assert (
        df.collect()
        == native_reader.csv(str(tmp_path), header=True).collect()
        == [(7, "x\ny", 2)]
    )
