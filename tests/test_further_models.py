"""Tests for forecasting and root cause diagnosis on synthetic data with a known signal."""

import json

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from faultcast import cli
from faultcast.models.network import class_cross_entropy
from faultcast.models.store import load_model
from faultcast.plans.diagnose import CAUSES, DIAGNOSER, diagnose
from faultcast.plans.forecast import FORECASTER, train_forecaster
from faultcast.schema import METRICS, TELEMETRY_FEATURES, double_fields_ddl
from faultcast.session import create_local_df
from faultcast.settings import ClassifierSettings, Schedule
from tests.compare import roc_auc
from tests.odd_tables import at

FAST_SETTINGS = ClassifierSettings(
    hidden=(8,), schedule=Schedule(0.05, batch_size=16, epochs=2, shards=2, mix_every=8)
)


def test_forecaster_predicts_next_window_without_data_leakage(spark, tmp_path):
    crises = np.random.default_rng(0).random((30, 45)) < 0.2
    leading_signal = np.roll(crises, -5, axis=1).astype(float)
    rows = [
        {
            "node_id": f"n{node}",
            "window_start": at(minute),
            "omen": leading_signal[node, minute],
            "crisis": int(crisis),
        }
        for (node, minute), crisis in np.ndenumerate(crises)
    ]
    first_normal = next(row for row in rows if not row["crisis"])
    rows.append(first_normal | {"crisis": 1})

    def run_forecast(name: str, history: list[dict]) -> pd.DataFrame:
        pq.write_table(pa.Table.from_pylist(history), tmp_path / f"{name}.parquet")
        df = train_forecaster(
            spark,
            f"{tmp_path}/{name}.parquet",
            f"{tmp_path}/{name}",
            str(tmp_path),
            5,
            FAST_SETTINGS,
        )
        return (
            df.toArrow()
            .to_pandas()
            .sort_values(["window_start", "node_id"], ignore_index=True)
        )

    baseline = run_forecast("plain", rows)
    assert len(baseline) == (~crises[:, :40]).sum() - 1
    splits = (
        ["train"] * 15
        + ["unused"] * 5
        + ["validation"] * 3
        + ["unused"] * 5
        + ["test"] * 12
    )
    assert baseline.groupby("window_start").split.first().tolist() == splits
    test_predictions = baseline[baseline.split == "test"]
    report = json.loads((tmp_path / "forecaster_evaluation.json").read_text())
    assert (
        report["roc_auc"]
        == roc_auc(test_predictions.next_crisis, test_predictions.probability)
        == 1
    )
    assert (
        load_model(spark, f"{tmp_path}/plain", FORECASTER).settings["horizon_minutes"]
        == 5
    )
    held_out_windows = {
        at(minute) for minute, split in enumerate(splits) if split in ("unused", "test")
    }
    perturbed = run_forecast(
        "changed",
        [
            row | {"omen": 9.0} if row["window_start"] in held_out_windows else row
            for row in rows
        ],
    )
    assert (perturbed.probability - baseline.probability)[
        baseline.split == "train"
    ].abs().max() < 1e-9


def test_class_cross_entropy_gradient_matches_finite_differences():
    logits = np.random.default_rng(0).normal(size=(4, 3))
    labels = np.array([0.0, 2, 1, 2])
    loss, gradient = class_cross_entropy(logits, logits, labels)
    perturbed_losses = [
        class_cross_entropy(logits + 1e-7 * step, logits, labels)[0]
        for step in np.eye(12).reshape(12, 4, 3)
    ]
    np.testing.assert_allclose(
        (np.array(perturbed_losses) - loss) / 1e-7, gradient.ravel(), atol=1e-6
    )


def test_diagnoser_trains_on_unambiguous_tickets_and_predicts_all_outage_windows(
    spark, tmp_path
):
    samples = [
        (f"n{n}", at(n + 0.5), *[50.0 * (n % 3 == i) + n % 5 for i in range(6)])
        for n in range(94)
    ]
    tickets = [(f"n{n}", at(n), at(n + 1), CAUSES[n % 3]) for n in range(91)] * 2
    tickets += [
        ("n90", at(90), at(91), "link_flap"),
        ("n91", at(91), at(92), "CPU_SPIKE"),
    ]
    tickets += [("n92", at(0), at(93), None)]
    telemetry_df = create_local_df(
        spark, samples, f"node_id string, ts timestamp, {double_fields_ddl(METRICS)}"
    )
    outages_df = create_local_df(
        spark,
        tickets,
        "node_id string, start_ts timestamp, end_ts timestamp, cause string",
    )
    result = (
        diagnose(telemetry_df, outages_df, str(tmp_path), str(tmp_path))
        .toPandas()
        .sort_values("window_start")
    )
    assert (
        result.split.tolist()
        == ["train"] * 45 + ["validation"] * 18 + ["test"] * 27 + ["unlabelled"] * 3
    )
    assert result.cause.tolist() == [
        *CAUSES * 30,
        None,
        None,
        None,
    ] and result.predicted_cause.tolist() == [*CAUSES * 31]
    assert result.confidence.between(1 / 3, 1).all()
    assert (
        load_model(spark, str(tmp_path), DIAGNOSER).scaler.features
        == TELEMETRY_FEATURES
    )
    assert (
        pd.read_parquet(tmp_path / "diagnoser_confusion.parquet").n_windows.tolist()
        == [9] * 3
    )


def test_cli_onboards_files_with_custom_columns_and_time_format(spark, tmp_path):
    files = {
        "telemetry.csv": "box,when,latency_ms\nr1,30.03.2024 23:40,5\nr1,30.03.2024 23:42,9\nr1,never,1\n",
        "flows.csv": "start_time,src_addr\n30.03.2024 23:45,10.0.0.1\n",
        "outages.csv": "box,start_ts,end_ts\nr1,30.03.2024 23:39,30.03.2024 23:41\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    command = [
        "--time-format",
        "dd.MM.yyyy HH:mm",
        "onboard",
        "--raw",
        str(tmp_path),
        "--output",
        f"{tmp_path}/out",
    ]
    with pytest.raises(ValueError, match="has no column for: node_id, ts"):
        cli.main(command, spark.newSession())
    cli.main(
        [*command, "--node-column", "box", "--time-column", "when"], spark.newSession()
    )
    windows = pd.read_parquet(tmp_path / "out" / "windows.parquet").sort_values(
        "window_start"
    )
    columns = [
        "box",
        "n_samples",
        "flow_count",
        "flow_bytes_sum",
        "in_outage",
        "metric_label",
    ]
    assert windows[columns].to_numpy().tolist() == [
        ["r1", 2, 0, 0, 1, 1],
        ["r1", 1, 1, 0, 0, 1],
    ]
    features = json.loads((tmp_path / "out" / "feature_cols.json").read_text())
    assert "latency_ms_p95" in features and "cpu_pct_mean" not in features
    counts = json.loads((tmp_path / "out" / "manifest.json").read_text())["sources"][
        "telemetry"
    ]
    assert (counts["rows_read"], counts["rows_kept"]) == (3, 2)
