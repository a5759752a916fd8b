"""Tests that larger inputs increase task count rather than task size, and that wide rows are not shuffled."""

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from faultcast.features.telemetry import build_window_features
from faultcast.operators.grid import WindowGrid
from faultcast.schema import METRICS, SLOPE_FEATURES
from faultcast.session import BROADCAST_ROWS, TASK_ROWS, create_local_df
from faultcast.storage import materialize, spool
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def limited(spark) -> SparkSession:
    """Create a session that treats a few thousand rows as large and disables automatic broadcast joins."""
    session = spark.newSession()
    session.conf.set("spark.faultcast.partitionRows", 400)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(TASK_ROWS, 100)
    session.conf.set(BROADCAST_ROWS, 10)
    return session


def samples(session: SparkSession, n_nodes: int = 30) -> DataFrame:
    """Generate an hour of synthetic per-minute samples. Node 0 has four times as many, creating a skewed block."""
    metric_exprs = [
        f"double(pmod(hash(id, {i}), 50)) AS {name}" for i, name in enumerate(METRICS)
    ]
    node_expr = "string(greatest(id div 60 - 3, 0)) AS node_id"
    ts_expr = "timestamp_seconds(id % 60 * 60 + id div 60 % 4) AS ts"
    return materialize(
        session.range(60 * (n_nodes + 3)).selectExpr(node_expr, ts_expr, *metric_exprs)
    )


def sites(session: SparkSession) -> DataFrame:
    return create_local_df(
        session,
        [("1", "north"), ("1", "north"), ("2", "west")],
        "node_id string, region string",
    )


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle exchange in the physical plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    exchange_inputs = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return [
        set(re.findall(r"(\w+)#\d+", column_list)) for column_list in exchange_inputs
    ]


def test_window_task_count_scales_with_node_count(limited, spark):
    small_df, large_df = (
        build_window_features(samples(limited, n), names=SLOPE_FEATURES)
        for n in (30, 60)
    )
    n_tasks = [
        df.select(F.spark_partition_id()).distinct().count()
        for df in (small_df, large_df)
    ]
    assert n_tasks[0] > 8 and n_tasks[1] > 1.5 * n_tasks[0]
    assert_same_rows(
        small_df.toArrow(),
        build_window_features(samples(spark), names=SLOPE_FEATURES).toArrow(),
    )


def test_only_skewed_blocks_are_shuffled_as_panes(limited, spark):
    names = ("cpu_pct_mean", "cpu_pct_std", "cpu_pct_p95")
    grid = WindowGrid(30, 1)
    unskewed_df = build_window_features(
        samples(limited).where("node_id != '0'"), grid, names
    )
    assert all(
        columns <= {"block", "node_id", "windows", "ts", "cpu_pct"}
        for columns in get_shuffled_columns(unskewed_df)
    )
    assert_same_rows(
        *(
            build_window_features(samples(session), grid, names).toArrow()
            for session in (limited, spark)
        )
    )
