"""Tests for explanations, ablation and drift with a categorical region column instead of one-hot columns."""

from functools import partial

import numpy as np
import pytest

from faultcast.analysis.behaviour import ablation, daily_drift
from faultcast.features import regions
from faultcast.models.network import Architecture
from faultcast.models.scaler import Scaler
from faultcast.models.scoring import explain
from faultcast.models.store import CLASSIFIER, Model
from tests.compare import assert_same_rows


def windows(spark, region_expr: str):
    return spark.range(200).selectExpr(
        "id AS row_no",
        "timestamp_seconds(id div 33 * 86400) AS window_start",
        "sin(id) AS cpu_pct_mean",
        f"string({region_expr}) AS region",
        "int(id % 3 = 0) AS crisis",
    )


def features(n_regions: int) -> tuple[str, ...]:
    return "cpu_pct_mean", *regions.get_indicator_names(
        list(map(str, range(n_regions)))
    )


def make_random_model(hidden: tuple[int, ...]) -> Model:
    rng = np.random.default_rng(1)
    network = Architecture.classifier(7, hidden)
    scaler = Scaler(
        features(6),
        tuple(rng.uniform(0, 1, 7).tolist()),
        tuple(rng.uniform(1, 2, 7).tolist()),
    )
    return Model(
        CLASSIFIER, scaler, network, np.append(network.initial_parameters(1)[:-1], 0.2)
    )


@pytest.mark.parametrize(
    "report", [daily_drift, ablation, partial(explain, keep=["row_no"])]
)
def test_reports_match_for_categorical_and_one_hot_regions(spark, report):
    # Cover regions that span a whole day, fall exactly on the daily 95th percentile, or are null, absent or unseen.
    categorical_df = windows(
        spark,
        "CASE WHEN id < 35 THEN 4 WHEN id % 11 = 0 THEN 9 ELSE nullif(id % 4, 3) END",
    )
    one_hot_df = regions.with_indicators(categorical_df.fillna("none"), features(6)[1:])
    model = make_random_model((5, 3))
    expected = report(one_hot_df, model).toArrow()
    assert expected.num_rows
    assert_same_rows(report(categorical_df, model), expected)


@pytest.mark.parametrize("hidden", [(), (5, 3)])
def test_contributions_match_full_forward_pass_per_ablated_feature(spark, hidden):
    model = make_random_model(hidden)
    attributions = explain(
        windows(spark, "id % 6"), model, ["row_no"], n_reasons=7
    ).collect()
    assert attributions
    for row in attributions:
        scaled = model.scaler.standardize(
            np.append(np.sin(row.row_no), np.eye(6)[row.row_no % 6])
        )
        baseline, ablated = model.output(
            np.array([scaled, scaled * (np.array(features(6)) != row.feature)])
        )[:, 0]
        assert row.contribution == pytest.approx(baseline - ablated, abs=1e-12)


def test_explain_and_drift_scale_to_20k_regions(spark):
    df = windows(spark, "id % 3 * 9999")
    feature_names = features(20_000)
    weights = np.zeros(20_002)
    weights[[feature_names.index("region_9999"), -1]] = 3, -1
    scaler = Scaler(
        feature_names, (0.0,) * len(feature_names), (1.0,) * len(feature_names)
    )
    model = Model(
        CLASSIFIER, scaler, Architecture.classifier(len(feature_names), ()), weights
    )
    attributions = explain(df, model, ["row_no"], n_reasons=1).collect()
    assert sorted(attributions) == [
        (row_no, 1, "region_9999", 1, 3) for row_no in range(1, 200, 3)
    ]
    drift_df = daily_drift(df, model).filter("feature != 'cpu_pct_mean'")
    assert drift_df.selectExpr("count(*)", "sum(scaled_mean)").first() == (
        7 * 20_000,
        pytest.approx(7),
    )
