"""Tests for incremental jobs, whose output must match a full batch run even after crashes and restarts."""

import threading
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from faultcast import cli
from faultcast.models.scoring import RISK_COLUMNS, RiskModels
from faultcast.queries import common_sql as sql
from faultcast.sources.landed import LandedTables
from faultcast.streaming import refresh
from faultcast.streaming.labels import TicketCorrections
from faultcast.streaming.refresh import StreamingScorer
from tests import odd_tables
from tests.compare import assert_same_rows
from tests.odd_tables import at, make_lines_table, make_log_line, format_timestamp

EDGE_CASE_TABLES = odd_tables.tables()


def write_landing_file(landing_dir: Path, table: pa.Table) -> None:
    landing_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, landing_dir / "_arriving")
    (landing_dir / "_arriving").rename(landing_dir / f"{uuid.uuid4().hex}.parquet")


def split_randomly_in_half(table: pa.Table) -> list[pa.Table]:
    return [
        table.take(indices)
        for indices in np.array_split(
            np.random.default_rng(8).permutation(len(table)), 2
        )
    ]


def polls(*samples: tuple[float, float, float]) -> pa.Table:
    """Build a single-node telemetry table from (event minute, packet loss, ingestion minute) tuples."""
    rows = [
        ("a", format_timestamp(event_minute), 1, 1, 1, loss, 1, 1, at(ingest_minute))
        for event_minute, loss, ingest_minute in samples
    ]
    return odd_tables.table(odd_tables.TELEMETRY_SCHEMA, rows)


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt the given files so that the test fails if any of them is read."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(b"?" * len(content))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def list_stored_files(base_dir: Path) -> list[Path]:
    return list(base_dir.glob("*/period=*/bucket=*/step=*/part-*"))


def test_cli_final_flag_flushes_remaining_windows(spark, tmp_path):
    write_landing_file(tmp_path / "landing" / "telemetry", polls((10, 2, 11)))
    path_args = [
        "--landing",
        f"{tmp_path}/landing",
        "--output",
        f"{tmp_path}/job",
        "--export",
        f"{tmp_path}/all.parquet",
    ]
    cli.main(["stream", "closed", *path_args, "--final"], spark)
    assert pq.read_table(tmp_path / "all.parquet")["n_timely"].to_pylist() == [1] * 5


def test_cli_exports_streaming_table(spark, tmp_path):
    write_landing_file(
        tmp_path / "landing" / "syslog_lines",
        make_lines_table([make_log_line(0, "a"), make_log_line(1, "a")]),
    )
    path_args = ["--landing", f"{tmp_path}/landing", "--output", f"{tmp_path}/job"]
    cli.main(
        [
            "stream",
            "incidents",
            *path_args,
            "--export",
            f"{tmp_path}/incidents.parquet",
        ],
        spark,
    )
    assert pq.read_table(tmp_path / "incidents.parquet")["n_events"].to_pylist() == [2]
    write_landing_file(tmp_path / "landing" / "telemetry", polls())
    with pytest.raises(SystemExit, match="needs --tables"):
        cli.main(["stream", "alerts", *path_args], spark)


@pytest.mark.parametrize(
    ("name", "column", "expected"),
    [("features", "n_samples", 2), ("tickets", "crisis", 1)],
)
def test_cli_applies_deliveries(spark, tmp_path, name, column, expected):
    tables_dir = odd_tables.write(
        tmp_path,
        telemetry=polls((5.2, 0, 6), (5.4, 0, 6)),
        outages=EDGE_CASE_TABLES["outages"][:1],
    )
    output_args = [
        "--output",
        f"{tmp_path}/job",
        "--export",
        f"{tmp_path}/table.parquet",
    ]
    cli.main(["deliveries", name, "--tables", tables_dir, *output_args], spark)
    assert pq.read_table(tmp_path / "table.parquet")[column].to_pylist() == [expected]


def test_ticket_corrections_require_initialized_label_table(
    spark, odd_folder, tmp_path
):
    with pytest.raises(RuntimeError, match="initialize"):
        TicketCorrections(spark, str(tmp_path)).apply_deliveries(
            LandedTables(spark, odd_folder).read("outages")
        )


@pytest.mark.parametrize("first_batch", [1, 30])
def test_initial_model_matches_batch_scores_regardless_of_micro_batch_split(
    spark, odd_folder, tmp_path, first_batch
):
    tables = LandedTables(spark, odd_folder)
    scorer = StreamingScorer(
        spark, str(tmp_path), tables.path("saved_models"), tables.history()
    )
    for batch_id, batch in enumerate(
        (
            EDGE_CASE_TABLES["window_history"][:first_batch],
            EDGE_CASE_TABLES["window_history"][first_batch:],
        )
    ):
        scorer.apply(spark.createDataFrame(batch), batch_id)
    expected_df = RiskModels.load(spark, tables.path("saved_models")).risks(
        tables.history(), ["row_no"]
    )
    assert_same_rows(scorer.table().select("row_no", *RISK_COLUMNS), expected_df)
