"""Tests for the physical plan properties that jobs need in order to scale to much larger inputs."""

import re

import pytest
from faultcast.models.splits import in_test_period
from faultcast.operators.ordering import with_row_number
from faultcast.queries import feeds
from faultcast.sources.landed import LandedTables


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins disabled, since no table would be small enough at scale."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_parsers_avoid_shuffle_and_cast_timestamps_once(large, odd_folder):
    for query in (feeds.telemetry_clean, feeds.flows_parse, feeds.syslog_parse):
        plan = get_executed_plan(query(large, odd_folder))
        assert "Exchange" not in plan and plan.count("as timestamp)") == 1


def test_holdout_period_filter_is_pushed_down(large, odd_folder):
    history_df = LandedTables(large, odd_folder).history()
    assert "GreaterThanOrEqual(window_start" in get_executed_plan(
        history_df.filter(in_test_period(history_df))
    )


def test_row_number_avoids_single_partition_exchange(tight):
    assert "SinglePartition" not in get_executed_plan(
        with_row_number(tight.range(1000), ["id"], "number")
    )
