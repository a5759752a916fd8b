"""Tests for window features and labels, using small inputs whose results can be verified by hand."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultcast.features import regions
from faultcast.features.labels import MetricRule, build_outage_labels, get_outage_ranges
from faultcast.features.logs import build_log_features
from faultcast.features.telemetry import assign_samples_to_blocks, build_window_features
from faultcast.operators.blocks import covered, spine_blocks
from faultcast.operators.grid import WindowGrid
from faultcast.operators.panes import aggregate_panes
from faultcast.schema import METRICS, WINDOW_KEY, double_fields_ddl
from faultcast.session import create_local_df
from faultcast.sources.flows import parse_flows
from faultcast.sources.syslog import parse_syslog
from tests import odd_tables
from tests.odd_tables import START, at, make_log_line


def make_cpu_samples(spark, *readings):
    rows = [("a", at(minute), cpu) for minute, cpu in readings]
    return create_local_df(spark, rows, "node_id string, ts timestamp, cpu_pct double")


def make_steady_samples(spark, packet_losses):
    rows = [
        ("a", at(n + 0.5), 1.0, 10.0 + n, 10.0 + n, loss, 1.0, 0.0)
        for n, loss in enumerate(packet_losses)
    ]
    return create_local_df(
        spark, rows, f"node_id string, ts timestamp, {double_fields_ddl(METRICS)}"
    )


def outages(spark, *intervals):
    rows = [("a", at(start), at(end)) for start, end in intervals]
    return create_local_df(
        spark, rows, "node_id string, start_ts timestamp, end_ts timestamp"
    )


def flows(spark, *lines):
    return parse_flows(spark.createDataFrame(odd_tables.make_lines_table(list(lines))))


def collect_by_minute(windows, column: str) -> dict:
    rows = windows.toArrow().to_pylist()
    return {
        int((row["window_start"] - START).total_seconds() // 60): row[column]
        for row in rows
    }


def marked(windows, column: str = "crisis") -> list[int]:
    return sorted(
        minute for minute, value in collect_by_minute(windows, column).items() if value
    )


@pytest.mark.parametrize(
    ("minutes", "grid", "expected"),
    [
        ([0.5, 2], WindowGrid(5, 1), {0: 2, 1: 1}),
        ([0.5, 2.01], WindowGrid(5, 1), {0: 2, 1: 1, 2: 1}),
        ([3, 3], WindowGrid(5, 1), {}),
        ([0, 8.5], WindowGrid(2, 1), {0: 1, 7: 1, 8: 1}),
        ([3, 5, 6.9, 7, 14], WindowGrid(2, 5), {5: 2}),
    ],
)
def test_window_starts_range_from_first_sample_to_last_exclusive(
    spark, minutes, grid, expected
):
    samples = make_cpu_samples(spark, *[(minute, 1.0) for minute in minutes])
    assert (
        collect_by_minute(
            build_window_features(samples, grid, ["n_samples"]), "n_samples"
        )
        == expected
    )


def test_computes_statistics_only_for_present_metrics(spark):
    (row,) = (
        build_window_features(
            make_cpu_samples(spark, (0, 10.0), (0.25, 40.0), (0.5, 70.0))
        )
        .drop(*WINDOW_KEY)
        .collect()
    )
    expected = {
        "mean": 40,
        "std": 600**0.5,
        "min": 10,
        "max": 70,
        "p95": 67,
        "slope": 2,
    }
    zero_slopes = {"latency_ms_slope": 0, "throughput_mbps_slope": 0}
    assert row.asDict() == pytest.approx(
        {f"cpu_pct_{name}": value for name, value in expected.items()} | zero_slopes
    )


def test_slope_is_zero_for_null_reading_or_single_timestamp(spark):
    samples = make_cpu_samples(
        spark, (0.1, 1.0), (0.2, None), (0.3, 9.0), (1.5, 1.0), (1.5, 9.0)
    )
    windows = build_window_features(
        samples, WindowGrid(1, 1), ["cpu_pct_mean", "cpu_pct_slope"]
    )
    assert [row[2:] for row in windows.collect()] == [(5.0, 0.0)] * 2


@pytest.mark.parametrize("limits", ["spark", "tight"])
def test_exact_and_approximate_p95_for_high_volume_node(request, limits):
    rng = np.random.default_rng(1)
    minutes = rng.uniform(18, 22, 8000).round(4)
    values = rng.lognormal(size=8000)
    samples = make_cpu_samples(
        request.getfixturevalue(limits), *zip(minutes.tolist(), values.tolist())
    )
    exact = collect_by_minute(
        build_window_features(samples, names=["cpu_pct_p95"]), "cpu_pct_p95"
    )
    estimated = collect_by_minute(
        build_window_features(samples, names=["cpu_pct_p95"], accuracy=500),
        "cpu_pct_p95",
    )
    assert sorted(exact) == sorted(estimated) == [18, 19, 20, 21] and estimated != exact
    for start, p95 in exact.items():
        low, expected, high = np.quantile(values[minutes >= start], [0.94, 0.95, 0.96])
        assert p95 == pytest.approx(expected, rel=1e-12)
        assert low <= estimated[start] <= high


@pytest.mark.parametrize("grid", [WindowGrid(60, 1), WindowGrid(50, 4)])
def test_long_windows_are_merged_from_panes_without_losing_precision(spark, grid):
    rng = np.random.default_rng(2)
    minutes = np.sort(rng.uniform(0, 70, 3000).round(3))
    noise = rng.integers(0, 64, 3000) / 64
    samples = make_cpu_samples(
        spark, *zip(minutes.tolist(), (1e6 + noise).tolist(), strict=True)
    )
    assert (
        aggregate_panes(
            assign_samples_to_blocks(samples, grid), grid, {"n": "count(*)"}
        ).count()
        <= 2 * 70
    )
    names = [
        "n_samples",
        *[f"cpu_pct_{stat}" for stat in ("mean", "min", "std", "slope")],
    ]
    windows = build_window_features(samples, grid, names)
    plan = windows._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.index("Generate inline")
        < plan.index("Exchange")
        < plan.index("partial_var_pop")
    )
    for start, actual in collect_by_minute(
        windows.withColumn("all", F.array(*names)), "all"
    ).items():
        in_window = (start <= minutes) & (minutes < start + grid.size_minutes)
        values = noise[in_window]
        slope = np.polyfit(60 * minutes[in_window], noise[in_window], 1)[0]
        assert actual == pytest.approx(
            [len(values), 1e6 + values.mean(), 1e6 + values.min(), values.std(), slope],
            abs=1e-8,
        )


@pytest.mark.parametrize(
    ("interval", "expected"),
    [
        ((6, 7), [2, 3, 4, 5, 6]),
        ((6, 6), [2, 3, 4, 5]),
        ((7, 5), [3, 4]),
        ((9, 2), []),
        ((9.5, 10**8), [5, 6, 7, 8, 9]),
    ],
)
def test_outage_labels_require_strict_overlap(spark, interval, expected):
    labels = build_outage_labels(
        make_cpu_samples(spark, (0, 1.0), (10, 1.0)), outages(spark, interval)
    )
    assert marked(labels, "in_outage") == expected


def test_multi_decade_spine_is_built_and_labelled_in_parallel(spark):
    spine = spine_blocks(
        make_cpu_samples(spark, (-28_000_000, 1.0), (0, 1.0)), WindowGrid()
    )
    partition_sizes = [
        n for _, n in spine.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3
    blocks = covered(
        spine,
        down=get_outage_ranges(outages(spark, (-20_000_000, -1_000_000)), WindowGrid()),
    )
    assert blocks.selectExpr(
        "sum(bit_count(windows))", "sum(bit_count(down))"
    ).first() == (28_000_000, 19_000_004)


def test_indicator_names_are_unique_ignoring_case():
    names = [
        "north",
        "North",
        "north ",
        "%4Eorth",
        "sørøy",
        "SØRØY",
        "a.b`c",
        "",
        "us-east",
        "West",
        "50%",
    ]
    columns = regions.get_indicator_names(names)
    assert columns[:2] == ["region_north", "region_%4Eorth"]
    assert columns[-3:] == ["region_us-east", "region_West", "region_50%"]
    assert len({column.lower() for column in columns}) == len(names)
    assert [regions.indicated_region(column) for column in columns] == names


def test_slow_rule_uses_only_latency_when_throughput_is_missing(spark):
    windows = build_window_features(
        make_steady_samples(spark, [0.0, 9.0, 0.0, 0.0]).drop("throughput_mbps"),
        WindowGrid(1, 1),
    )
    rule = MetricRule.fit(windows)
    assert marked(windows.withColumn("crisis", rule.is_slow())) == [3]
    assert marked(windows.withColumn("crisis", rule.fires())) == [1, 3]


def test_log_features_use_per_window_counts_and_unbounded_lookback(tight):
    lines = [
        make_log_line(-9000, "a"),
        make_log_line(2, "a", "cpu spike", "err"),
        make_log_line(2.5, "a", "LINK DOWN", "INFO"),
    ]
    lines += [
        make_log_line(2.5, "a", "BGP  DOWN, LINK DOWN"),
        make_log_line(1, "A"),
        make_log_line(4, "a"),
    ]
    events = parse_syslog(tight.createDataFrame(odd_tables.make_lines_table(lines)))
    windows = build_log_features(
        make_steady_samples(tight, [0.0] * 4), events, WindowGrid(1, 1)
    )
    assert collect_by_minute(windows, "since_critical_s") == {
        0: 540_000,
        1: 540_060,
        2: 540_120,
        3: 60,
    }
    counts = windows.filter("log_count > 0").drop(*WINDOW_KEY, "since_critical_s")
    assert counts.collect() == [(3, 2, 0, 0, 1, 0, 0, 0, 1)]
