"""Compare distributed operators with pandas and plain Python on skewed data (one hot key has a third of the rows)."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from faultcast.operators import blocks, intervals, ordering
from faultcast.operators.grid import WindowGrid
from faultcast.operators.joins import Lookup
from faultcast.operators.quantiles import Quantile, grouped_quantiles, table_quantiles
from faultcast.operators.vectors import sum_over_partitions
from faultcast.session import run_in_parallel, create_local_df
from faultcast.storage import materialize

N_ROWS = 9000


@pytest.fixture(scope="module")
def skewed() -> pd.DataFrame:
    rng = np.random.default_rng(5)
    return pd.DataFrame(
        {
            "id": rng.permutation(N_ROWS),
            "key": np.where(
                rng.random(N_ROWS) < 1 / 3,
                "hot",
                rng.integers(0, 40, N_ROWS).astype(str),
            ),
            "tied": np.where(
                rng.random(N_ROWS) < 0.6, 0.0, rng.normal(size=N_ROWS).round(1)
            ),
            "smooth": rng.lognormal(0, 3, N_ROWS),
            "holed": np.where(
                rng.random(N_ROWS) < 0.3, np.nan, rng.normal(size=N_ROWS)
            ),
        }
    )


@pytest.fixture(scope="module", params=["spark", "tight"])
def rows(request, skewed):
    session = request.getfixturevalue(request.param)
    return materialize(
        session.createDataFrame(pa.Table.from_pandas(skewed)).repartition(3)
    )


def collect_sorted_by_id(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values("id", ignore_index=True)


def get_max_partition_size(df) -> int:
    counts_df = df.groupBy(F.spark_partition_id()).agg(F.count(df.columns[-1]))
    return max(count for _, count in counts_df.collect())


def test_running_sum_and_min(rows, skewed):
    result = collect_sorted_by_id(
        ordering.with_running_aggregates(
            rows, ["key"], ["id"], {"total": rows.id}, {"least": rows.holed}
        )
    )
    groups = skewed.sort_values("id", ignore_index=True).fillna(np.inf).groupby("key")
    assert list(result.columns) == [*skewed.columns, "total", "least"]
    assert result.total.tolist() == groups.id.cumsum().tolist()
    assert result.least.fillna(np.inf).tolist() == groups.holed.cummin().tolist()


def test_row_number_follows_sort_order(rows, skewed):
    result = collect_sorted_by_id(
        ordering.with_row_number(rows, ["key", "id"], "number", start=0)
    ).sort_values("number")
    assert result.number.tolist() == list(range(N_ROWS))
    assert result.id.tolist() == skewed.sort_values(["key", "id"]).id.tolist()


def test_lag_preserves_nulls(rows, skewed):
    lagged_df = ordering.with_previous(rows, ["key"], ["id"], ["holed"]).select(
        "id", "previous.holed"
    )
    np.testing.assert_array_equal(
        collect_sorted_by_id(lagged_df).holed,
        skewed.sort_values("id").groupby("key").holed.shift(),
    )


def test_ties_get_average_rank(rows, skewed):
    result = collect_sorted_by_id(
        ordering.with_average_rank(rows, ["key"], "tied", "place")
    )
    assert (
        result.place.tolist()
        == skewed.sort_values("id").groupby("key").tied.rank().tolist()
    )


def test_multilevel_range_bucketing_and_aggregation_match_pandas(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(ordering, "_CUT_FAN", 4)
    monkeypatch.setattr(ordering, "_CARRY_FAN", 5)
    session = spark.newSession()
    session.conf.set("spark.faultcast.taskRows", 200)
    df = materialize(
        session.createDataFrame(pa.Table.from_pandas(skewed)).replace("7", None, "key")
    )
    totals, lagged, ranks = run_in_parallel(
        session,
        [
            lambda: collect_sorted_by_id(
                ordering.with_running_aggregates(
                    df, ["key"], ["id"], {"n_rows": df.id}, {"least": df.holed}
                )
            ),
            lambda: collect_sorted_by_id(
                ordering.with_previous(df, ["key"], ["id"], ["holed"]).select(
                    "id", "previous.holed"
                )
            ),
            lambda: collect_sorted_by_id(
                ordering.with_average_rank(df, [], "tied", "place")
            ),
        ],
    )
    ordered = skewed.sort_values("id", ignore_index=True)
    assert list(totals.columns) == [*skewed.columns, "n_rows", "least"]
    assert totals.n_rows.tolist() == ordered.groupby("key").id.cumsum().tolist()
    assert (
        totals.least.fillna(np.inf).tolist()
        == ordered.fillna(np.inf).groupby("key").holed.cummin().tolist()
    )
    np.testing.assert_array_equal(lagged.holed, ordered.groupby("key").holed.shift())
    assert ranks.place.tolist() == ordered.tied.rank().tolist()


def test_hot_key_and_tied_values_are_split_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.faultcast.taskRows", 100)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    hot_key_df = session.range(20_000).selectExpr(
        "id", "'hot' AS key", "if(id % 10 = 0, id, 0) AS value"
    )
    assert (
        get_max_partition_size(
            ordering.with_previous(hot_key_df, ["key"], ["id"], ["id"])
        )
        < 6000
    )
    assert (
        get_max_partition_size(
            ordering.with_average_rank(hot_key_df, ["key"], "value", "place")
        )
        < 6000
    )


@pytest.mark.parametrize("level", [0.0, 0.01, 0.5, 0.95])
def test_table_quantiles_are_exact(rows, skewed, level):
    columns = ["tied", "smooth", "holed"]
    quantiles = {name: Quantile(name, level) for name in columns}
    result = table_quantiles(
        rows, {**quantiles, "none": Quantile("double(NULL)", level)}
    )
    assert result.pop("none") is None
    assert result == pytest.approx(skewed[columns].quantile(level).to_dict(), rel=1e-12)


def test_grouped_quantiles_are_exact(rows, skewed):
    quantiles = {"low": Quantile("holed", 0.1), "high": Quantile("smooth", 0.95)}
    result = (
        grouped_quantiles(rows, ["key"], quantiles, {"n": "count(holed)"})
        .toPandas()
        .set_index("key")
        .sort_index()
    )
    groups = skewed.groupby("key")
    assert result.n.tolist() == groups.holed.count().tolist()
    np.testing.assert_allclose(result.low, groups.holed.quantile(0.1), rtol=1e-12)
    np.testing.assert_allclose(result.high, groups.smooth.quantile(0.95), rtol=1e-12)


def test_lookup_splits_rows_into_matched_and_unmatched(rows, skewed):
    lookup_df = materialize(
        rows.where("key > '3'").groupBy("key").agg(F.count("*").alias("n_rows"))
    )
    lookup = Lookup(lookup_df, ["key"])
    assert collect_sorted_by_id(lookup.matched(rows)).id.tolist() == sorted(
        skewed.id[skewed.key > "3"]
    )
    assert collect_sorted_by_id(lookup.unmatched(rows)).id.tolist() == sorted(
        skewed.id[skewed.key <= "3"]
    )


def test_sums_vectors_across_many_partitions(spark):
    def count_and_sum_ids(batches):
        ids = [value for batch in batches for value in batch["id"].to_pylist()]
        return np.array([len(ids), sum(ids)])

    assert sum_over_partitions(
        spark.range(30, numPartitions=35), 35, count_and_sum_ids
    ).tolist() == [30, 435]


def test_window_coverage_and_runs_match_set_based_reference(tight):
    rng = np.random.default_rng(2)
    starts = rng.integers(-300, 300, 40).tolist()
    lengths = rng.choice([-3, 0, 1, 7, 59, 130], 40).tolist()
    ranges = [
        (f"n{i % 4}", start, start + length)
        for i, (start, length) in enumerate(zip(starts, lengths))
    ]
    schema = "node_id string, first_window bigint, last_window bigint"
    blocks_df = blocks.ranges_to_blocks(
        create_local_df(tight, [(f"n{node}", -250, 250) for node in range(5)], schema)
    )
    coverage_df = blocks.covered(
        blocks_df, hit=create_local_df(tight, [*ranges, ("n0", 240, 10**9)], schema)
    )
    ranges.append(("n0", 240, 250))
    expected = {
        (node, window)
        for node, first, last in ranges
        for window in range(first, last + 1)
    }
    expected = {(node, window) for node, window in expected if abs(window) <= 250}
    assert {
        (row.node_id, row.window_no)
        for row in blocks.explode_mask(coverage_df, "hit").collect()
    } == expected

    runs = intervals.merge_adjacent(
        blocks.blocks_to_ranges(coverage_df.withColumn("windows", F.col("hit"))), {}
    ).collect()
    expected_starts = {
        (node, window)
        for node, window in expected
        if (node, window - 1) not in expected
    }
    assert {(run.node_id, run.first_window) for run in runs} == expected_starts
    expected_ends = {
        (node, window)
        for node, window in expected
        if (node, window + 1) not in expected
    }
    assert {(run.node_id, run.last_window) for run in runs} == expected_ends
    assert sum(run.n_windows for run in runs) == len(expected)


def test_merges_overlapping_and_adjacent_intervals(tight):
    bounds = [
        (0, 10),
        (2, 3),
        (10, 12),
        (2, 3),
        (20, 20),
        (30, 25),
        *[(low, low + 2) for low in range(40, 100, 3)],
    ]
    df = create_local_df(
        tight, [("a", *pair) for pair in bounds], "k string, low int, high int"
    )
    merged_df = intervals.merge_overlapping(df, ["k"])
    assert sorted((row.low, row.high) for row in merged_df.collect()) == [
        (0, 12),
        *bounds[6:],
    ]


def test_interval_event_stats_match_brute_force(tight):
    rng = np.random.default_rng(4)
    node_intervals = {
        (f"n{rng.integers(3)}", *rng.integers(0, 60, 2).tolist()) for _ in range(80)
    }
    events = [(f"n{rng.integers(2)}", int(rng.integers(0, 60))) for _ in range(70)]
    result = intervals.with_event_stats(
        create_local_df(
            tight, node_intervals, "node_id string, low bigint, high bigint"
        ),
        create_local_df(tight, events, "node_id string, at bigint"),
    ).collect()
    assert len(result) == len(node_intervals)
    for row in result:
        event_times = [
            ts
            for node, ts in events
            if node == row.node_id and row.low <= ts < row.high
        ]
        assert (row.n_events, row.first_event) == (
            len(event_times),
            min(event_times, default=None),
        )


@pytest.mark.parametrize(("size", "stride"), [(0, 1), (5, -1), (2.5, 1)])
def test_window_grid_requires_positive_integer_minutes(size, stride):
    with pytest.raises(ValueError, match="whole, positive minutes"):
        WindowGrid(size, stride)
