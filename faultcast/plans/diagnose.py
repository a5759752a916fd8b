"""Diagnosis job: train on ticketed outages to predict the cause of an outage window from its telemetry."""

import logging
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast import storage
from faultcast.features.labels import get_outage_ranges
from faultcast.features.telemetry import (
    assign_samples_to_blocks,
    aggregate_block_features,
    fill_missing_features,
)
from faultcast.functions.sql import aggregate
from faultcast.models.network import Architecture, class_cross_entropy, softmax
from faultcast.models.scaler import train_scaler
from faultcast.models.scoring import apply_model
from faultcast.models.splits import TEST, part, split_by_time
from faultcast.models.store import Model, load_model, save_model
from faultcast.models.training import Trainer, training_data
from faultcast.operators.blocks import BLOCK_KEY, covered, flag, sampled_blocks
from faultcast.operators.grid import DEFAULT_GRID, WindowGrid
from faultcast.operators.joins import Lookup
from faultcast.schema import LABEL, TELEMETRY_FEATURES, WINDOW_KEY
from faultcast.settings import ClassifierSettings, Schedule
from faultcast.sources.files import write_table

DIAGNOSER = "diagnoser"
UNLABELLED = "unlabelled"
CAUSES = ("congestion", "cpu_spike", "link_flap")
# Outage windows are rare, so use a small network with a small batch size and a high learning rate.
SETTINGS = ClassifierSettings(
    hidden=(64,), dropout=0.1, schedule=Schedule(learning_rate=0.01, batch_size=32)
)

logger = logging.getLogger(__name__)


def outage_windows(
    samples_df: DataFrame,
    outages_df: DataFrame,
    causes: Sequence[str] = CAUSES,
    grid: WindowGrid = DEFAULT_GRID,
) -> DataFrame:
    """Compute telemetry features only for windows that contain samples and overlap an outage ticket.

    ``cause`` is the entry of ``causes`` reported by the overlapping tickets, or null if they report several or none.
    """
    ranges_df = get_outage_ranges(outages_df, grid)
    blocks_df = storage.materialize(sampled_blocks(samples_df, grid))
    ranges_by_cause = {
        f"cause_{i}": ranges_df.filter(F.col("cause") == cause)
        for i, cause in enumerate(causes)
    }
    masks_df = storage.materialize(
        covered(blocks_df, down=ranges_df, **ranges_by_cause)
        .filter("down != 0")
        .drop("windows")
    )
    outage_blocks = Lookup.of(
        masks_df.join(blocks_df, BLOCK_KEY).selectExpr(
            *BLOCK_KEY, "down AS windows", "n_rows"
        ),
        BLOCK_KEY,
    )
    windows_df = fill_missing_features(
        aggregate_block_features(
            assign_samples_to_blocks(samples_df, grid), outage_blocks, grid
        )
    )
    features = [name for name in TELEMETRY_FEATURES if name in windows_df.columns]
    cause_cols = [
        F.when(F.expr(flag(mask)) == 1, cause)
        for mask, cause in zip(ranges_by_cause, causes, strict=True)
    ]
    ticketed_df = windows_df.join(masks_df.hint("merge"), BLOCK_KEY).withColumn(
        "named", F.array_compact(F.array(*cause_cols))
    )
    return grid.dated(
        ticketed_df, "if(size(named) = 1, named[0], NULL) AS cause", *features
    )


def _fit(
    labelled_df: DataFrame, causes: Sequence[str], settings: ClassifierSettings
) -> Model | None:
    features = [name for name in TELEMETRY_FEATURES if name in labelled_df.columns]
    encoded_df = labelled_df.withColumn(
        LABEL, F.array_position(F.lit(list(causes)), F.col("cause")) - 1
    )
    architecture = Architecture.classifier(
        len(features), settings.hidden, n_outputs=len(causes)
    )
    with training_data(
        encoded_df, train_scaler(encoded_df, features), settings.schedule
    ) as data:
        if not data.train.n_rows:
            return None
        trainer = Trainer(
            DIAGNOSER,
            data,
            settings,
            architecture,
            class_cross_entropy,
            settings.dropout,
        )
        model = trainer.best_model(trainer.run())
    return replace(model, settings={**model.settings, "causes": list(causes)})


def predict_causes(
    windows_df: DataFrame, model: Model, keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns with the ``predicted_cause`` and its probability, ``confidence``."""

    def predict_batch(scaled_features: np.ndarray) -> Sequence[np.ndarray]:
        probabilities = softmax(model.output(scaled_features))
        return np.array(model.settings["causes"], object)[
            probabilities.argmax(axis=1)
        ], probabilities.max(axis=1)

    return apply_model(
        windows_df,
        model,
        keep,
        {"predicted_cause": "string", "confidence": "double"},
        predict_batch,
    )


def diagnose(
    samples_df: DataFrame,
    outages_df: DataFrame,
    models: str,
    reports: str,
    causes: Sequence[str] = CAUSES,
    settings: ClassifierSettings = SETTINGS,
    grid: WindowGrid = DEFAULT_GRID,
) -> DataFrame:
    """Train on the earliest outage windows with a known cause, save the model, and score all outage windows.

    Returns each outage window's ``cause``, ``split``, ``predicted_cause`` and ``confidence``; the last two are
    null if there was no training data. The report is a confusion matrix for the test split.
    """
    spark = samples_df.sparkSession
    keep = [*WINDOW_KEY, "cause", "split"]
    windows_df = storage.spool(outage_windows(samples_df, outages_df, causes, grid))
    labelled_df = split_by_time(
        windows_df.filter("cause IS NOT NULL"), settings.split, settings.schedule.seed
    )
    df = labelled_df.unionByName(
        windows_df.filter("cause IS NULL").withColumn("split", F.lit(UNLABELLED))
    )
    if (model := _fit(labelled_df, causes, settings)) is None:
        logger.warning("no rows to train the %s on: nothing saved", DIAGNOSER)
        return df.selectExpr(
            *keep, "string(NULL) AS predicted_cause", "double(NULL) AS confidence"
        )
    save_model(spark, model, models)
    predictions_df = storage.materialize(
        predict_causes(df, load_model(spark, models, DIAGNOSER), keep)
    )
    confusion_df = aggregate(
        part(predictions_df, TEST),
        ["cause", "predicted_cause"],
        {"n_windows": "count(*)"},
    )
    write_table(confusion_df, f"{reports}/{DIAGNOSER}_confusion.parquet")
    return predictions_df
