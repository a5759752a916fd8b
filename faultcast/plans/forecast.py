"""Forecasting job: predict from a normal window whether the node will be in crisis at the forecast horizon."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultcast import storage
from faultcast.functions.sql import aggregate
from faultcast.functions.times import MINUTE, timestamp_literal
from faultcast.models import metrics
from faultcast.models.scaler import train_scaler
from faultcast.models.scoring import classify
from faultcast.models.splits import (
    MIN_TIMESTAMPS,
    TEST,
    TRAIN,
    VALIDATION,
    Timeline,
    part,
)
from faultcast.models.store import Model, load_model, save_model
from faultcast.models.training import Trainer, training_data
from faultcast.operators.joins import Lookup, salted_join
from faultcast.plans.dataset import read_dataset
from faultcast.schema import LABEL, WINDOW_KEY
from faultcast.settings import ClassifierSettings, SplitShares
from faultcast.sources.versions import publish_json

FORECASTER = "forecaster"
UNUSED = "unused"

logger = logging.getLogger(__name__)


def with_next_label(df: DataFrame, horizon_minutes: int) -> DataFrame:
    """Return the rows of normal windows, relabelled with the label of the window ``horizon_minutes`` later.

    Rows without such a later window are dropped. A window is in crisis if any of its rows is.
    """
    windows_df = aggregate(
        df, WINDOW_KEY, {"own": f"max({LABEL})", "n_rows": "count(*)"}
    )
    shifted_start = f"timestamp_micros(unix_micros(window_start) - {horizon_minutes * MINUTE}L) AS window_start"
    future_df = windows_df.selectExpr("node_id", shifted_start, f"own AS {LABEL}")
    label_lookup = Lookup.of(
        windows_df.filter("own = 0").join(future_df, list(WINDOW_KEY)).drop("own"),
        WINDOW_KEY,
    )
    hashed_df = df.drop(LABEL).withColumn("_row", F.xxhash64("*"))
    return salted_join(hashed_df, label_lookup, "_row").drop("_row", "n_rows")


def _split_without_leaks(
    df: DataFrame, timeline: Timeline, shares: SplitShares, horizon_minutes: int
) -> DataFrame:
    """Split by time and, to prevent label leakage, mark rows as unused if their label comes from a later split."""
    boundaries = zip(
        (TRAIN, VALIDATION),
        map(timeline.time_at, timeline.split_positions(shares)),
        strict=True,
    )
    is_train_leak, is_validation_leak = (
        (F.col("split") == split)
        & (
            F.col("window_start")
            >= timestamp_literal(next_start - horizon_minutes * MINUTE)
        )
        for split, next_start in boundaries
    )
    split_col = F.when(is_train_leak | is_validation_leak, UNUSED).otherwise(
        F.col("split")
    )
    return timeline.split(df, shares).withColumn("split", split_col)


def _fit(
    df: DataFrame, features: tuple[str, ...], settings: ClassifierSettings
) -> Model | None:
    with training_data(df, train_scaler(df, features), settings.schedule) as data:
        trainer = replace(Trainer.of(data, settings), name=FORECASTER)
        return trainer.best_model(trainer.run()) if data.train.n_rows else None


def train_forecaster(
    spark: SparkSession,
    dataset_path: str,
    models: str,
    reports: str,
    horizon_minutes: int = 5,
    settings: ClassifierSettings = ClassifierSettings(),
) -> DataFrame:
    """Train the classifier network on the label ``horizon_minutes`` ahead, save it, and report test metrics.

    Returns each usable row's keys, ``split``, ``next_crisis`` and the saved model's ``probability``. The result
    is empty if there are too few distinct timestamps to split by. If there are no training rows, no model is
    saved and every probability is 0.5.
    """
    if horizon_minutes <= 0:
        raise ValueError(f"the horizon must lie ahead: {horizon_minutes}")
    dataset_df, features = read_dataset(spark, dataset_path)
    df = storage.spool(with_next_label(dataset_df, horizon_minutes))
    timeline = Timeline(df)
    if len(timeline) < MIN_TIMESTAMPS:
        df = df.limit(0).withColumn("split", F.lit(UNUSED))
    else:
        df = _split_without_leaks(df, timeline, settings.split, horizon_minutes)
    output_cols = [
        name for name in ("row_no", *WINDOW_KEY, "split", LABEL) if name in df.columns
    ]
    if model := _fit(df, features, settings):
        save_model(
            spark,
            replace(
                model, settings={**model.settings, "horizon_minutes": horizon_minutes}
            ),
            models,
        )
        scored_df = storage.materialize(
            classify(df, load_model(spark, models, FORECASTER), output_cols).drop(
                "logit"
            )
        )
        summary_df = metrics.summarize_metrics(
            metrics.count_by_score(part(scored_df, TEST), "probability")
        ).selectExpr(*metrics.REPORT_COLUMNS)
        report = {"horizon_minutes": horizon_minutes, **summary_df.first().asDict()}
        publish_json(spark, f"{reports}/{FORECASTER}_evaluation.json", report)
    else:
        logger.warning("no rows to train the %s on: nothing saved", FORECASTER)
        scored_df = df.selectExpr(*output_cols, "0.5D AS probability")
    return scored_df.withColumnRenamed(LABEL, "next_crisis")
