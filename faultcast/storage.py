"""Helpers for Hadoop-compatible file systems and for storing intermediate results that survive executor loss."""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves identically on every machine."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _sorted_paths(spark: SparkSession, statuses) -> list[str]:
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    if not paths:
        return []
    # Fetch all paths in one JVM call to avoid several Py4J round trips per path.
    return sorted(
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return _sorted_paths(spark, fs.globStatus(hadoop_path))


def entries(spark: SparkSession, folder: str) -> list[str]:
    """List the paths in a directory without glob expansion. Return an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    return (
        _sorted_paths(spark, fs.listStatus(hadoop_path))
        if fs.exists(hadoop_path)
        else []
    )


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not exist, creating parent directories as needed."""
    fs, target_path = _resolve_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _resolve_path(spark, source)[1], target_path
    ):
        raise OSError(f"cannot move {source} to {target}")


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging directory path, and delete anything left there on exit."""
    fs, hadoop_path = _resolve_path(spark, f"{parent}/staged-{uuid.uuid4().hex}")
    try:
        yield hadoop_path.toString()
    finally:
        fs.delete(hadoop_path, True)


def write_bytes(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Write a small file, creating parent directories and overwriting any existing content."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    write_bytes(spark, path, json.dumps(value, indent=2).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_bytes(spark, path))


def _warehouse_folder(spark: SparkSession) -> str:
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:") and not spark.sparkContext.master.startswith(
        "local"
    ):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"{warehouse_dir}/faultcast-work"


def shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, accessible to every executor.

    If that is unset, fall back to the session's warehouse directory, which must not be a local path on a cluster.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(
            spark.conf.get("spark.checkpoint.dir", None) or _warehouse_folder(spark)
        )
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path for a scratch directory on shared storage."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint so that they can be reused without recomputation."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def spool(rows: DataFrame, **options: str | int) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so that scans of wide rows benefit from column pruning."""
    path = new_work_folder(rows.sparkSession, "spool")
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store_with_metrics(
    rows: DataFrame,
    *aggregates: str | Column,
    store: Callable[[DataFrame], Any] = materialize,
) -> tuple[Any, list]:
    """Return the result of ``store(rows)`` and the values of ``aggregates``, observed in the same pass."""
    observation = Observation()
    columns = [
        F.expr(aggregate) if isinstance(aggregate, str) else aggregate
        for aggregate in aggregates
    ]
    metrics = [column.alias(f"measure_{i}") for i, column in enumerate(columns)]
    result = store(rows.observe(observation, *metrics))
    # Spark reports no observed metrics for a plan that it optimizes to an empty relation.
    values = (
        observation.get.values()
        if observation._jo.getRow().size()
        else rows.limit(0).agg(*metrics).first()
    )
    return result, list(values)
