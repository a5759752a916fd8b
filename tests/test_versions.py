"""Tests that tables remain readable when a write fails at any step. All failures are simulated."""

from datetime import date
from itertools import count

import pytest
from pyspark.sql import functions as F

from faultcast import cli, storage
from faultcast.sources.files import (
    read_table_metadata,
    read_table,
    overwrite_day_partitions,
    write_table,
)
from faultcast.sources.versions import publish_json, read_published_json

DAYS = [date(2024, 3, day) for day in (1, 2, 3)]


def values(df) -> list:
    return sorted(row.id for row in df.collect())


def make_daily_rows(spark, start_id: int, n_days: int = 3):
    return spark.range(n_days, numPartitions=1).selectExpr(
        f"id + {start_id} AS id", "DATE '2024-03-01' + int(id) AS day"
    )


def simulate_crash_after_renames(monkeypatch, n_renames: int) -> None:
    """Fail every rename after the first `n_renames`, simulating a killed process that cannot clean up."""
    original_rename = storage.rename
    call_counter = count()

    def failing_rename(*args) -> None:
        if next(call_counter) >= n_renames:
            raise OSError("killed")
        original_rename(*args)

    monkeypatch.setattr(storage, "rename", failing_rename)


@pytest.mark.parametrize("name", ["rows.parquet", "rows.csv"])
def test_task_failure_preserves_previous_version_and_cleans_up_staging(
    spark, tmp_path, name
):
    path = str(tmp_path / name)
    write_table(spark.range(2), path)
    with pytest.raises(Exception, match="lost"):
        write_table(
            spark.range(9).filter(
                F.when(F.col("id") == 8, F.raise_error("lost")).otherwise(True)
            ),
            path,
        )
    assert values(read_table(spark, path)) == [0, 1] and not list(
        tmp_path.rglob("staged-*")
    )


@pytest.mark.parametrize(("n_renames", "seen"), [(0, [0]), (1, [0]), (2, [0, 1])])
def test_table_is_readable_after_crash_at_any_publish_step(
    spark, tmp_path, monkeypatch, n_renames, seen
):
    path = f"{tmp_path}/rows.parquet"
    write_table(spark.range(1), path)
    with monkeypatch.context() as patched, pytest.raises(OSError, match="killed"):
        simulate_crash_after_renames(patched, n_renames)
        write_table(spark.range(2), path)
    (tmp_path / "_rows.parquet.versions" / "staged-abandoned" / "_temporary").mkdir(
        parents=True
    )
    assert values(read_table(spark, path)) == seen
    write_table(spark.range(3), path)
    assert (
        values(spark.read.parquet(path)) == [0, 1, 2]
        and values(read_table(spark, path, back=1)) == seen
    )


@pytest.mark.parametrize(("n_renames", "seen"), [(0, 1), (1, 1), (2, 2)])
def test_metadata_is_consistent_with_data_after_crash(
    spark, tmp_path, monkeypatch, n_renames, seen
):
    path = f"{tmp_path}/rows.parquet"
    assert read_table_metadata(spark, path) == {}
    write_table(spark.range(1), path, notes={"n": 1})
    with monkeypatch.context() as patched, pytest.raises(OSError, match="killed"):
        simulate_crash_after_renames(patched, n_renames)
        write_table(spark.range(2), path, notes={"n": 2})
    assert (
        read_table_metadata(spark, path)["n"] == read_table(spark, path).count() == seen
    )


@pytest.mark.parametrize(
    ("n_renames", "seen"), [(0, "first"), (1, "first"), (2, "second")]
)
def test_json_report_is_readable_after_crash_at_any_publish_step(
    spark, tmp_path, monkeypatch, n_renames, seen
):
    path = f"{tmp_path}/report.json"
    publish_json(spark, path, "first")
    with monkeypatch.context() as patched, pytest.raises(OSError, match="killed"):
        simulate_crash_after_renames(patched, n_renames)
        publish_json(spark, path, "second")
    assert read_published_json(spark, path) == seen
    publish_json(spark, path, "third")
    assert storage.read_json(spark, path) == "third"
    cli.main(["roll-back", path], spark)
    assert storage.read_json(spark, path) == seen


def test_publish_json_never_exposes_partial_writes_or_overwrites_directories(
    spark, tmp_path, monkeypatch
):
    path = f"{tmp_path}/report.json"
    original_write_bytes = storage.write_bytes
    assert read_published_json(spark, path) is None
    publish_json(spark, path, [1])
    with pytest.raises(FileExistsError):
        publish_json(spark, str(tmp_path), [1])

    def fail_after_partial_write(spark, path: str, content: bytes) -> None:
        original_write_bytes(spark, path, content[:2])
        raise OSError("full")

    monkeypatch.setattr(storage, "write_bytes", fail_after_partial_write)
    with pytest.raises(OSError, match="full"):
        publish_json(spark, path, [2])
    assert storage.read_json(spark, path) == [1] and not list(
        tmp_path.rglob("staged-*")
    )


def test_table_can_be_overwritten_from_itself_and_rolled_back(spark, tmp_path):
    path = f"{tmp_path}/rows.csv"
    write_table(spark.range(2), path)
    with pytest.raises(FileNotFoundError, match="no earlier version"):
        cli.main(["roll-back", path], spark)
    write_table(read_table(spark, path).selectExpr("id + 10 AS id"), path)
    cli.main(["roll-back", path], spark)
    assert values(read_table(spark, path)) == [0, 1] and values(
        read_table(spark, path, back=1)
    ) == [10, 11]
    with pytest.raises(FileNotFoundError, match="only 1 earlier"):
        read_table(spark, path, back=2)


def test_overwrite_day_partitions_commits_per_partition_without_data_loss(
    spark, tmp_path, monkeypatch
):
    path = f"{tmp_path}/days.parquet"
    write_table(make_daily_rows(spark, 0), path, ["day"])
    with monkeypatch.context() as patched, pytest.raises(OSError, match="killed"):
        simulate_crash_after_renames(patched, 4)
        overwrite_day_partitions(make_daily_rows(spark, 10), path, "day", DAYS[:2])
    assert sorted(read_table(spark, path).collect()) == [
        (1, DAYS[1]),
        (2, DAYS[2]),
        (10, DAYS[0]),
    ]
    overwrite_day_partitions(
        make_daily_rows(spark, 20, n_days=2), path, "day", DAYS[1:]
    )
    assert values(spark.read.parquet(path)) == [10, 21]
    with pytest.raises(ValueError, match="other columns"):
        overwrite_day_partitions(
            make_daily_rows(spark, 0).withColumn("more", F.lit(1)), path, "day", DAYS
        )


def test_overwrite_day_partitions_accepts_empty_table_but_rejects_missing_table(
    spark, tmp_path
):
    path = f"{tmp_path}/days.parquet"
    with pytest.raises(FileNotFoundError):
        overwrite_day_partitions(make_daily_rows(spark, 0), path, "day", DAYS)
    write_table(make_daily_rows(spark, 0).limit(0), path, ["day"])
    overwrite_day_partitions(make_daily_rows(spark, 0), path, "day", DAYS[:1])
    assert read_table(spark, path).collect() == [(0, DAYS[0])]
