"""Tests for dataset splits, feature scaling, training, model persistence and scoring."""

import json
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultcast.models import splits
from faultcast.models.scaler import Scaler, get_feature_names
from faultcast.models.scoring import RiskModels, align_features, classify, reconstruct
from faultcast.models.store import CLASSIFIER, load_model, save_model
from faultcast.plans.dataset import Dataset
from faultcast.plans.experiments import warm_start
from faultcast.session import create_local_df
from faultcast.settings import AutoencoderSettings, ClassifierSettings, Schedule
from tests.compare import assert_same_rows

FAST_SCHEDULE = Schedule(learning_rate=0.01, batch_size=32, epochs=3)
SMALL_CLASSIFIER = ClassifierSettings(hidden=(8,), schedule=FAST_SCHEDULE)
SMALL_AUTOENCODER = AutoencoderSettings(hidden=(8,), latent=2, schedule=FAST_SCHEDULE)


@pytest.fixture(scope="module")
def history(spark, odd_folder):
    return spark.read.parquet(f"{odd_folder}/window_history.parquet")


@pytest.fixture(scope="module")
def models(spark, odd_folder):
    return RiskModels.load(spark, f"{odd_folder}/saved_models.parquet")


def sizes(df) -> dict:
    return dict(df.groupBy("split").count().collect())


def test_split_ratios_apply_to_distinct_timestamps_not_rows(spark):
    df = spark.range(60).selectExpr(
        "id AS row_no", "timestamp_seconds(least(id, 9) * 50000) AS window_start"
    )
    assert sizes(splits.split_by_time(df)) == {"train": 5, "validation": 2, "test": 53}


def test_too_few_timestamps_fall_back_to_random_split_with_exact_sizes(spark, tight):
    def run_split(session, n_partitions: int):
        df = session.range(4999).selectExpr(
            "id AS row_no", "timestamp_seconds(id div 600) AS window_start"
        )
        return splits.split_by_time(df.repartition(n_partitions))

    split_df = run_split(spark, 1)
    assert sizes(split_df) == {"train": 2501, "validation": 999, "test": 1499}
    test_fractions = (
        split_df.groupBy("window_start")
        .agg(F.avg((split_df.split == "test").cast("int")))
        .collect()
    )
    assert all(abs(fraction - 0.3) < 0.1 for _, fraction in test_fractions)
    assert_same_rows(run_split(tight, 5), split_df)


def test_holdout_period_includes_at_least_latest_timestamp(spark):
    df = spark.range(3).selectExpr("id", "timestamp_seconds(id * 60) AS window_start")
    assert [row.id for row in df.where(splits.in_test_period(df)).collect()] == [2]


@pytest.mark.parametrize(
    ("n_normal", "expected"), [(100, (100, False)), (99, (150, True))]
)
def test_too_few_normal_windows_fall_back_to_all_with_a_warning(
    spark, caplog, n_normal, expected
):
    df, used_all = splits.normal_windows(
        spark.range(150).selectExpr(f"int(id >= {n_normal}) AS crisis")
    )
    assert (df.count(), used_all) == expected
    assert ("using all windows" in caplog.text) == used_all


def test_scaler_uses_population_stddev_and_unit_scale_for_constants(spark):
    df = create_local_df(
        spark,
        [(1.0, 0.1, True), (5.0, 0.1, False)] * 7,
        "x double, flat double, flag boolean",
    )
    scaler = Scaler.fit(df.repartition(3), df.columns)
    assert scaler.mean == pytest.approx(
        (3, 0.1, 0.5)
    ) and scaler.scale == pytest.approx((2, 1, 0.5))
    with pytest.raises(ValueError, match="values: x$"):
        Scaler.fit(df.withColumn("x", F.when(df.flag, df.x)), df.columns)


def test_model_save_load_round_trip(spark, models, tmp_path, caplog):
    save_model(
        spark, replace(models.autoencoder, settings={"latent": 3}), str(tmp_path)
    )
    loaded = RiskModels.load(spark, str(tmp_path))
    assert loaded.classifier is None and "no classifier" in caplog.text
    assert (loaded.autoencoder.scaler, loaded.autoencoder.settings) == (
        models.autoencoder.scaler,
        {"latent": 3},
    )
    assert loaded.autoencoder.architecture == models.autoencoder.architecture
    assert np.array_equal(loaded.autoencoder.parameters, models.autoencoder.parameters)


def test_missing_model_scores_no_rows_and_contributes_zero_risk(history, models):
    assert (
        classify(history, None, ["row_no"]).isEmpty()
        and reconstruct(history, None, ["row_no"]).isEmpty()
    )
    cases = (
        ("classifier", "supervised", "unsupervised"),
        ("autoencoder", "unsupervised", "supervised"),
    )
    for missing_model, missing_component, active_component in cases:
        risks = replace(models, **{missing_model: None}).risks(history, []).toPandas()
        assert (
            not risks[f"risk_{missing_component}"].any()
            and risks[f"risk_{active_component}"].any()
        )
        assert (risks.risk_final == risks[f"risk_{active_component}"] / 2).all()
    assert RiskModels(None, None).risks(history, []).distinct().collect() == [(0, 0, 0)]


def test_inference_input_is_aligned_to_model_features(spark):
    df = create_local_df(spark, [("north",), ("North",)], "region string")
    features = ["flow_count", "region_north", "region_unknown"]
    assert align_features(df, features).select(features).collect() == [
        (0, True, False),
        (0, False, False),
    ]
    with pytest.raises(ValueError, match="cpu_pct_mean"):
        align_features(df, ["cpu_pct_mean"])


def test_warm_start_saves_best_step_and_does_not_overwrite_model(
    spark, history, models, tmp_path
):
    dataset = Dataset(history, get_feature_names(history))
    losses = warm_start(
        dataset, models.classifier, str(tmp_path), n_updates=1
    ).collect()
    assert losses[1].val_loss < losses[0].val_loss
    saved_model = load_model(spark, str(tmp_path), CLASSIFIER)
    assert np.abs(
        saved_model.parameters - models.classifier.parameters
    ).max() == pytest.approx(0.001)
    with pytest.raises(FileExistsError):
        warm_start(dataset, saved_model, str(tmp_path))
