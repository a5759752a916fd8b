"""End-to-end tests for the batch jobs, from input files to output files."""

import gzip
import json
import re
import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pandas as pd
import pytest

from faultcast import cli, storage
from faultcast.models.splits import in_test_period, part, split_by_time
from faultcast.plans.dataset import build_dataset, read_dataset
from faultcast.schema import METRICS
from faultcast.settings import Settings
from faultcast.sources.flows import FIELDS
from tests.odd_tables import at, make_flow_line, make_log_line, format_timestamp

SETTINGS = """
window: {size_minutes: 2}
classifier: {hidden: [4], schedule: {epochs: 2, batch_size: 16}}
autoencoder: {hidden: [4], latent: 2, schedule: {epochs: 2, batch_size: 16}}
"""


def write_raw(raw_dir: Path, *file_names: str) -> str:
    """Write synthetic raw files covering 30 minutes for two nodes, one of which has an outage."""
    valid_samples = [
        f"{format_timestamp(n)},{node},{n % 7},{n % 5},100,0.5,40,0"
        for n in range(31)
        for node in "ab"
    ]
    malformed_samples = ["soon,a,1,1,1,1,1,1", f"{format_timestamp(3)},,x,,,,,"]
    ticket = f'a,{format_timestamp(5)},{format_timestamp(9)},"cut,\nin two lines"'
    files = {
        "telemetry.csv": [
            "timestamp,node_id," + ",".join(METRICS),
            *valid_samples,
            *malformed_samples,
        ],
        "capture.binetflow": [
            "StartTime,Dur",
            "# note",
            *[make_flow_line(n, f"10.0.0.{n % 3}") for n in range(9)],
        ],
        "syslog.txt": [make_log_line(25.5, "b"), "noise"],
        "outages.csv": ["node_id,start_ts,end_ts,cause", ticket, "a,soon,,"],
        "sites.csv": ["node_id,owner,region", "a,x,west", "b,y,West", "c,z,east"],
    }
    raw_dir.mkdir(exist_ok=True)
    for name in file_names or files:
        (raw_dir / name).write_text("\n".join(files[name]) + "\n")
    return str(raw_dir)


def read_csv_folder(folder: Path) -> pd.DataFrame:
    return pd.concat(map(pd.read_csv, sorted(folder.glob("part-*.csv"))))


def list_part_files(folder: Path) -> set[Path]:
    return set(folder.rglob("part-*"))


def test_custom_time_formats_apply_to_all_sources(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    epoch_seconds = int(at(25).timestamp())
    write_raw(raw_dir)
    extra_lines = {
        "telemetry.csv": f"{epoch_seconds},a,1,1,1,1,1,1",
        "capture.binetflow": f"{epoch_seconds},1,tcp,10.0.0.1",
        "syslog.txt": f'{epoch_seconds} node=a severity=INFO msg="fine"',
        "outages.csv": f"a,{at(28):%Y-%m-%d %H:%M},{at(29):%Y-%m-%d %H:%M},cut",
    }
    for name, line in extra_lines.items():
        (raw_dir / name).write_text((raw_dir / name).read_text() + line)
    format_args = ["--time-format", "epoch_s", "--time-format", "yyyy-MM-dd HH:mm"]
    cli.main(
        [
            *format_args,
            "ingest",
            "--raw",
            str(raw_dir),
            "--interim",
            f"{tmp_path}/interim",
        ],
        spark.newSession(),
    )
    sources = storage.read_json(spark, f"{tmp_path}/interim/manifest.json")["sources"]
    assert [entry["rows_kept"] for entry in sources.values()] == [64, 10, 2, 3, 3]
    build_dataset(spark, f"{tmp_path}/interim", f"{tmp_path}/processed")
    assert (
        read_dataset(spark, f"{tmp_path}/processed")
        .rows.where("node_id = 'a' AND crisis = 1")
        .count()
        == 8 + 5
    )


def test_infer_output_is_sorted_by_risk_rank(spark, odd_folder, tmp_path):
    path_args = [
        "--dataset",
        f"{odd_folder}/window_history.parquet",
        "--models",
        f"{odd_folder}/saved_models.parquet",
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    cli.main(["infer", *path_args, "--output", f"{tmp_path}/risks.csv"], session)
    assert len(list_part_files(tmp_path)) > 1
    assert read_csv_folder(tmp_path / "risks.csv").risk_rank.tolist() == list(
        range(1, 291)
    )


def test_example_settings_match_defaults():
    assert (
        Settings.from_yaml(
            (Path(__file__).parents[1] / "settings.example.yaml").read_text()
        )
        == Settings()
    )
    with pytest.raises(ValueError, match="unknown setting 'size'"):
        Settings.from_yaml("window: {size: 3}")


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir in storage.new_work_folder(spark, "any")
    assert all(
        checkpoint_dir in file for file in storage.spool(spark.range(3)).inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(
        spark.conf, "get", {"spark.sql.warehouse.dir": "file:/warehouse"}.get
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.new_work_folder(spark, "any")
