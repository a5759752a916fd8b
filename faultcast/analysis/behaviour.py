"""Model behaviour reports: feature drift, top-risk nodes, threshold sweeps, detection delay and ablation."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultcast.analysis.outages import episodes
from faultcast.features.regions import indicated_region
from faultcast.functions.sql import aggregate
from faultcast.functions.times import MINUTE, utc_date
from faultcast.models import metrics
from faultcast.models.inputs import InputLayout, Matrix, mask_columns
from faultcast.models.network import sigmoid
from faultcast.models.scaler import Scaler
from faultcast.models.scoring import (
    ALERT_THRESHOLD,
    align_features,
    apply_model,
    classify,
    round_score,
)
from faultcast.models.splits import TEST, TRAIN, VALIDATION
from faultcast.models.store import Model
from faultcast.operators.grid import DEFAULT_GRID, WindowGrid
from faultcast.operators.intervals import with_event_stats
from faultcast.operators.quantiles import Quantile, grouped_quantiles
from faultcast.schema import LABEL, METRICS, WINDOW_KEY
from faultcast.session import create_local_df
from faultcast.storage import materialize

FEATURE_GROUPS = (*METRICS, "flow", "region")

_TAIL_QUANTILE = 0.95


def _compute_column_drift(windows: DataFrame, scaler: Scaler) -> DataFrame:
    values = align_features(windows, scaler.features).select(
        utc_date("window_start").alias("window_day"),
        F.posexplode(scaler.standardized()).alias("slot", "x"),
    )
    aggs = {
        "n_rows": "count(*)",
        "scaled_mean": "avg(x)",
        "scaled_std": "if(min(x) = max(x), 0D, stddev_pop(x))",
    }
    drift = grouped_quantiles(
        values,
        ["window_day", "slot"],
        {"scaled_p95": Quantile("x", _TAIL_QUANTILE)},
        aggs,
    )
    feature = F.lit(list(scaler.features))[F.col("slot")].alias("feature")
    return drift.select("window_day", feature, *aggs, "scaled_p95")


def _compute_indicator_drift(windows: DataFrame, scaler: Scaler) -> DataFrame:
    """Compute indicator drift from daily row counts per ``region``, which suffice because indicators are binary."""
    day_regions = windows.select(utc_date("window_start").alias("window_day"), "region")
    counts = materialize(
        aggregate(day_regions, ["window_day", "region"], {"n_set": "count(*)"})
    )
    slots = enumerate(map(indicated_region, scaler.features))
    regions = create_local_df(windows.sparkSession, slots, "slot int, region string")
    daily_totals = aggregate(counts, ["window_day"], {"n_rows": "sum(n_set)"})
    day_slots = daily_totals.selectExpr(
        "*", f"explode(sequence(0, {len(scaler.features) - 1})) AS slot"
    )
    day_features = day_slots.join(
        scaler.to_frame(windows.sparkSession).join(regions, "slot"), "slot"
    )
    feature_counts = day_features.join(counts, ["window_day", "region"], "left").fillna(
        0, "n_set"
    )
    rank_past_last_zero = f"{_TAIL_QUANTILE}D * (n_rows - 1) - (n_rows - n_set - 1)"
    return feature_counts.selectExpr(
        "window_day",
        "feature",
        "n_rows",
        "(n_set / n_rows - mean) / scale AS scaled_mean",
        "sqrt(n_set / n_rows * (1 - n_set / n_rows)) / scale AS scaled_std",
        f"(least(greatest({rank_past_last_zero}, 0D), 1D) - mean) / scale AS scaled_p95",
    )


def daily_drift(windows: DataFrame, model: Model | None) -> DataFrame:
    """Return the daily mean, standard deviation and p95 of each feature after the model's scaling.

    Without drift, the mean stays near 0 and the standard deviation near 1. Rows with a ``region`` column instead of
    indicator columns are counted by region, so the cost per row is independent of the number of regions.
    """
    if model is None:
        stats_ddl = "scaled_mean double, scaled_std double, scaled_p95 double"
        return create_local_df(
            windows.sparkSession,
            [],
            f"window_day date, feature string, n_rows bigint, {stats_ddl}",
        )
    scalers = model.scaler.cut(
        len(InputLayout.of(windows, model.scaler.features).columns)
    )
    parts = zip((_compute_column_drift, _compute_indicator_drift), scalers, strict=True)
    return reduce(
        DataFrame.union,
        [drift_fn(windows, scaler) for drift_fn, scaler in parts if scaler.features],
    )


def get_top_risk_nodes(risks: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top nodes by peak ``risk_final``, with the first window in which each reached its peak."""
    scores = risks.withColumns(
        {"window_day": utc_date("window_start"), "risk": round_score("risk_final")}
    )
    peak = "max(struct(risk, -unix_micros(window_start) AS earliness))"
    daily_peaks = aggregate(
        scores,
        ["window_day", "node_id"],
        {
            "peak_risk": f"{peak}.risk",
            "peak_window": f"timestamp_micros(-{peak}.earliness)",
            "n_rows": "count(*)",
        },
    )
    # Spark applies the rank limit in each task before the shuffle, so no task receives all of a day's nodes.
    rank = F.row_number().over(
        Window.partitionBy("window_day").orderBy(F.desc("peak_risk"), "node_id")
    )
    top_nodes = daily_peaks.withColumn("place", rank).filter(F.col("place") <= top_n)
    return top_nodes.select(
        "window_day", "place", "node_id", "peak_risk", "peak_window", "n_rows"
    )


def sweep_thresholds(split_df: DataFrame, classifier: Model | None) -> DataFrame:
    """Compute confusion counts at each whole-percent threshold for the validation and test splits.

    ``chosen`` flags the lowest threshold with the best validation F1, so the test split gives a held-out
    evaluation of that threshold.
    """
    scored = classify(
        split_df.filter(F.col("split") != TRAIN), classifier, ["split", LABEL]
    )
    sweep = metrics.confusion_by_percent(
        scored, "probability", "split", [VALIDATION, TEST] if classifier else []
    )
    is_best = "row_number() OVER (PARTITION BY split ORDER BY f1 DESC, threshold_pct) = 1 AND f1 IS NOT NULL"
    flagged = sweep.selectExpr("*", f"{is_best} AND split = '{VALIDATION}' AS best")
    return flagged.selectExpr(
        "* EXCEPT (best)", "any(best) OVER (PARTITION BY threshold_pct) AS chosen"
    )


def compute_detection_delays(
    windows: DataFrame,
    classifier: Model | None,
    lead_minutes: int = 5,
    grid: WindowGrid = DEFAULT_GRID,
) -> DataFrame:
    """Return each crisis episode's first alert and delay, from ``lead_minutes`` before it through its last window."""
    alert_windows = classify(windows, classifier, WINDOW_KEY).filter(
        round_score("probability") >= ALERT_THRESHOLD
    )
    alerts = alert_windows.selectExpr("node_id", "unix_micros(window_start) AS at")
    start = grid.start_micros("first_window")
    search_intervals = episodes(
        windows if classifier else windows.limit(0), {}, grid
    ).selectExpr(
        "*",
        f"{start} - {lead_minutes * MINUTE} AS low",
        f"{grid.start_micros('last_window')} + 1 AS high",
    )
    return with_event_stats(search_intervals, alerts).selectExpr(
        "node_id",
        f"timestamp_micros({start}) AS episode_start",
        "n_windows",
        "timestamp_micros(first_event) AS first_alert",
        f"(first_event - {start}) div {MINUTE} AS delay_minutes",
    )


def ablation(
    windows: DataFrame, classifier: Model | None, groups: Sequence[str] = FEATURE_GROUPS
) -> DataFrame:
    """Report the classifier's alert count and ROC AUC at baseline and with each feature group ``withheld``.

    Groups match features by name prefix. Withheld features are set to their training mean, without
    retraining. All variants are scored in one pass.
    """
    names = classifier.scaler.features if classifier else ()
    masks = [
        np.zeros(len(names), bool),
        *[np.array([name.startswith(group) for name in names]) for group in groups],
    ]

    def score_variants(scaled: Matrix) -> list[np.ndarray]:
        return [
            sigmoid(classifier.output(mask_columns(scaled, mask))[:, 0])
            for mask in masks
        ]

    variants = ["none", *groups]
    scored = apply_model(
        windows, classifier, [LABEL], dict.fromkeys(variants, "double"), score_variants
    )
    summary = metrics.summarize_metrics(
        metrics.count_by_score_columns(scored, variants, "withheld"), ["withheld"]
    )
    report = summary.selectExpr(
        "withheld", "tp + fp AS n_alerts", "mean_score AS mean_probability", "roc_auc"
    )
    return report if classifier else report.limit(0)
