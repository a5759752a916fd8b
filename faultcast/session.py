"""Spark session setup, size limits and related helpers."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TASK_ROWS = "spark.faultcast.taskRows"
PARTITION_ROWS = "spark.faultcast.partitionRows"
BROADCAST_ROWS = "spark.faultcast.broadcastRows"
STATE_BUCKETS = "spark.faultcast.stateBuckets"
TIME_FORMATS = "spark.faultcast.timeFormats"

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default encoding, this supports predicate pushdown, so timestamp filters can skip Parquet row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Tasks that write to at most this many partitions skip the sort before writing.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The tuning does not affect results."""
    builder = SparkSession.builder.appName("faultcast").config(
        map={**_DEFAULTS, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows a task may hold for one group before the group is split."""
    return int(spark.conf.get(TASK_ROWS, "50000"))


def partition_rows(spark: SparkSession) -> int:
    """Return the target number of rows a task holds in memory across all of its groups."""
    return int(spark.conf.get(PARTITION_ROWS, "250000"))


def repartition_by_size(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by ``keys`` for a step that holds ``n_rows`` in memory, scaling the partition count to match.

    Adaptive query execution never adds partitions here, and it relies on compressed size, a poor proxy for memory use.
    """
    min_partitions = math.ceil(n_rows / partition_rows(df.sparkSession))
    if min_partitions <= 1:
        return df.repartition(*keys)
    return df.repartition(
        max(min_partitions, shuffle_partitions(df.sparkSession)), *keys
    )


def broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a lookup table."""
    return int(spark.conf.get(BROADCAST_ROWS, "100000"))


def time_formats(spark: SparkSession) -> tuple[str, ...]:
    """Return the additional timestamp formats that all readers accept, configured as a ``|``-separated list."""
    return tuple(filter(None, spark.conf.get(TIME_FORMATS, "").split("|")))


def run_in_parallel(
    spark: SparkSession, jobs: Iterable[Callable], max_workers: int = 6
) -> list:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small, possibly empty DataFrame from literal rows. Using Arrow keeps it a local relation."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
