"""Batch inference on windows. Rows are scored in Arrow batches within each partition, without a shuffle."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultcast.features import regions
from faultcast.models.inputs import InputLayout, Matrix, get_batch_slices
from faultcast.models.network import sigmoid
from faultcast.models.reconstruction import Reconstruction
from faultcast.models.store import AUTOENCODER, CLASSIFIER, Model, load_models
from faultcast.operators.ordering import with_row_number
from faultcast.schema import FLOW_FEATURES
from faultcast.storage import materialize

RISK_COLUMNS = ("risk_supervised", "risk_unsupervised", "risk_final")
ALERT_THRESHOLD = 0.5
SCORE_DECIMALS = 9

_VARIANTS_PER_BATCH = 2048

logger = logging.getLogger(__name__)


def round_score(score: str | Column) -> Column:
    """Round a score to nine decimals for comparison and ranking, so floating-point noise does not break ties."""
    return F.round(score, SCORE_DECIMALS)


def align_features(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Align new windows with the features a model was trained on.

    Missing flow features are filled with 0. Missing region indicators are derived from ``region``, so an
    unseen region sets none. Any other missing feature raises ``ValueError``.
    """
    missing = [name for name in features if name not in rows.columns]
    if missing_required := [
        name
        for name in missing
        if name not in FLOW_FEATURES and not name.startswith(regions.INDICATOR_PREFIX)
    ]:
        raise ValueError(f"the rows lack model features: {', '.join(missing_required)}")
    if not missing:
        return rows
    if "region" not in rows.columns:
        rows = rows.withColumn("region", regions.region_from_indicators(rows))
    rows = rows.withColumns(
        {name: F.lit(0.0) for name in missing if name in FLOW_FEATURES}
    )
    return regions.with_indicators(
        rows, [name for name in missing if name not in FLOW_FEATURES]
    )


def _map_features(
    rows: DataFrame,
    features: Sequence[str],
    keep: Sequence[str],
    output_types: Mapping[str, str],
    predict_fn: Callable[[Matrix], Sequence[np.ndarray]],
) -> DataFrame:
    """Apply ``predict_fn`` to feature batches. Return the ``keep`` columns and those declared in ``output_types``."""
    layout = InputLayout.of(rows, features)
    input_df = align_features(rows, layout.columns).selectExpr(
        *keep, *layout.selection()
    )
    schema = dict(input_df.dtypes[:-2]) | dict(output_types)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = layout.matrix(batch)
            predictions = (
                predict_fn(matrix[batch_slice])
                for batch_slice in get_batch_slices(matrix)
            )
            results = [
                pa.array(np.concatenate(chunks))
                for chunks in zip(*predictions, strict=True)
            ]
            yield pa.record_batch([*batch.columns[:-2], *results], names=list(schema))

    return input_df.mapInArrow(
        score_partition, ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
    )


def apply_model(
    rows: DataFrame,
    model: Model | None,
    keep: Sequence[str],
    output_types: Mapping[str, str],
    predict_fn: Callable[[Matrix], Sequence[np.ndarray]],
) -> DataFrame:
    """Return the ``keep`` columns and the results of ``predict_fn`` on scaled inputs. Empty if ``model`` is None."""
    if model is None:
        null_exprs = [
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in output_types.items()
        ]
        return rows.selectExpr(*keep, *null_exprs).limit(0)
    scaler = model.scaler
    return _map_features(
        rows,
        scaler.features,
        keep,
        output_types,
        lambda raw: predict_fn(scaler.standardize(raw)),
    )


def classify(
    rows: DataFrame, classifier: Model | None, keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns with the classifier's ``logit`` and crisis ``probability``."""

    def predict_batch(scaled: Matrix) -> Sequence[np.ndarray]:
        logits = classifier.output(scaled)[:, 0]
        return logits, sigmoid(logits)

    return apply_model(
        rows,
        classifier,
        keep,
        {"logit": "double", "probability": "double"},
        predict_batch,
    )


def _compute_feature_contributions(classifier: Model, scaled: np.ndarray) -> np.ndarray:
    """Return the drop in each row's logit when each feature in turn is ablated (set to 0).

    First-layer pre-activations are computed once per row; each ablation only subtracts one feature's term.
    """
    (weight, bias), *_ = classifier.architecture.layers(classifier.parameters)
    forward = partial(classifier.architecture.forward_from_sums, classifier.parameters)
    pre_activations = scaled @ weight.T + bias
    contributions = np.empty_like(scaled)
    logits = forward(pre_activations)[:, 0]
    for start in range(0, scaled.size, _VARIANTS_PER_BATCH):
        rows, cols = np.divmod(
            np.arange(start, min(start + _VARIANTS_PER_BATCH, scaled.size)),
            scaled.shape[1],
        )
        contributions[rows, cols] = (
            logits[rows]
            - forward(
                pre_activations[rows] - scaled[rows, cols, None] * weight.T[cols]
            )[:, 0]
        )
    return contributions


def explain(
    rows: DataFrame, classifier: Model | None, keep: Sequence[str], n_reasons: int = 3
) -> DataFrame:
    """Return the top ``n_reasons`` contributing features for each alert, one row per feature.

    A feature's ``contribution`` is the drop in the logit when only that feature is set to its training mean.
    ``place`` ranks contributions in descending order, with ties broken by the model's feature order. Each alert
    costs one pass through the later layers per feature; other rows need only a single pass.
    """
    fields = {"feature": "string", "feature_value": "double", "contribution": "double"}
    if classifier is None:
        return apply_model(rows, None, keep, {"place": "int", **fields}, tuple)
    names = np.array(classifier.scaler.features, object)
    ranks = range(1, min(n_reasons, len(names)) + 1)

    def explain_batch(inputs: Matrix) -> Sequence[np.ndarray]:
        scaled = classifier.scaler.standardize(inputs)
        is_alert = (
            sigmoid(classifier.output(scaled)[:, 0]).round(SCORE_DECIMALS)
            >= ALERT_THRESHOLD
        )
        contributions = _compute_feature_contributions(
            classifier, np.asarray(scaled[is_alert])
        )
        top_indices = np.argsort(-contributions.round(SCORE_DECIMALS), kind="stable")[
            :, : len(ranks)
        ]
        indices, values, top_contributions = (
            np.zeros((len(inputs), len(ranks)), dtype) for dtype in (int, float, float)
        )
        indices[is_alert], top_contributions[is_alert] = (
            top_indices,
            np.take_along_axis(contributions, top_indices, 1),
        )
        values[is_alert] = np.take_along_axis(
            np.asarray(inputs[is_alert]), top_indices, 1
        )
        return [
            is_alert,
            *chain.from_iterable(
                zip(names[indices.T], values.T, top_contributions.T, strict=True)
            ),
        ]

    output_types = {"is_alert": "boolean"} | {
        f"{name}_{rank}": dtype for rank in ranks for name, dtype in fields.items()
    }
    alerts_df = _map_features(
        rows, classifier.scaler.features, keep, output_types, explain_batch
    ).filter("is_alert")
    stack_args = ", ".join(
        f"{rank}, " + ", ".join(f"{name}_{rank}" for name in fields) for rank in ranks
    )
    return alerts_df.selectExpr(
        *keep, f"stack({len(ranks)}, {stack_args}) AS (place, {', '.join(fields)})"
    )


def reconstruct(
    rows: DataFrame, autoencoder: Model | None, keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns with the autoencoder's reconstruction errors for each row.

    ``anomaly_score`` is the mean squared error over the scaled features. ``top_feature`` has the largest
    error, ``top_error``. ``baseline_error`` is the score of a model that always predicts the mean.
    """

    def compute_errors(scaled: Matrix) -> Sequence[np.ndarray]:
        errors = np.square(autoencoder.output(scaled) - scaled)
        names = np.array(autoencoder.scaler.features, dtype=object)
        return (
            errors.mean(axis=1),
            names[errors.argmax(axis=1)],
            errors.max(axis=1),
            np.square(scaled).mean(axis=1),
        )

    output_types = {
        "anomaly_score": "double",
        "top_feature": "string",
        "top_error": "double",
        "baseline_error": "double",
    }
    return apply_model(rows, autoencoder, keep, output_types, compute_errors)


def get_score_range(scored_df: DataFrame) -> tuple[float | None, float | None]:
    """Return the minimum and maximum ``anomaly_score``."""
    return tuple(
        scored_df.selectExpr("min(anomaly_score)", "max(anomaly_score)").first()
    )


def normalized_anomaly(
    low: Column | float | None, high: Column | float | None
) -> Column:
    """Min-max normalize ``anomaly_score``, mapping ``low`` to 0 and ``high`` to just under 1."""
    return (F.col("anomaly_score") - low) / (F.lit(high).cast("double") - low + 1e-9)


def blend_risks(
    scored_df: DataFrame, low: Column | float | None, high: Column | float | None
) -> DataFrame:
    """Derive the three risk columns from :meth:`RiskModels.score`; ``risk_final`` is the mean of the other two."""
    normalized_df = scored_df.withColumn(
        "risk_unsupervised", normalized_anomaly(low, high)
    ).drop("anomaly_score")
    return normalized_df.withColumn(
        "risk_final", F.expr("(risk_supervised + risk_unsupervised) / 2")
    )


def ranked(risks_df: DataFrame, tie_breakers: Sequence[str]) -> DataFrame:
    """Add ``risk_rank``, 1 for the highest ``risk_final``; equal risks are ordered by ``tie_breakers``."""
    keyed_df = risks_df.withColumn("_down", -round_score("risk_final"))
    return with_row_number(keyed_df, ["_down", *tie_breakers], "risk_rank").drop(
        "_down"
    )


@dataclass(frozen=True)
class RiskModels:
    """An ensemble of the classifier and the autoencoder. A missing model contributes a risk of 0."""

    classifier: Model | None
    autoencoder: Model | None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RiskModels":
        models = load_models(spark, path, CLASSIFIER, AUTOENCODER)
        for name, model in zip((CLASSIFIER, AUTOENCODER), models, strict=True):
            if model is None:
                logger.warning("no %s in %s: its share of every risk is 0", name, path)
        return cls(*models)

    def score(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns with ``risk_supervised`` and the raw ``anomaly_score``, computed in one pass."""
        classifier = self.classifier
        autoencoder = self.autoencoder
        models = [model for model in (classifier, autoencoder) if model]
        if not models:
            return rows.selectExpr(
                *keep, "0D AS risk_supervised", "0D AS anomaly_score"
            )
        features = tuple(
            dict.fromkeys(name for model in models for name in model.scaler.features)
        )
        indices = {name: index for index, name in enumerate(features)}
        reconstruction = autoencoder and Reconstruction(
            autoencoder.architecture, autoencoder.parameters
        )

        def prepare_inputs(model: Model, raw: Matrix) -> Matrix:
            names = model.scaler.features
            return model.scaler.standardize(
                raw
                if names == features
                else np.asarray(raw)[:, [*map(indices.get, names)]]
            )

        def predict_batch(raw: Matrix) -> Sequence[np.ndarray]:
            probability = anomaly_score = np.zeros(len(raw))
            if classifier:
                probability = sigmoid(
                    classifier.output(prepare_inputs(classifier, raw))[:, 0]
                )
            if autoencoder:
                anomaly_score = reconstruction.errors(prepare_inputs(autoencoder, raw))
            return probability, anomaly_score

        return _map_features(
            rows,
            features,
            keep,
            {"risk_supervised": "double", "anomaly_score": "double"},
            predict_batch,
        )

    def risks(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and the three risk columns, with anomaly scores normalized over ``rows``."""
        scored_df = materialize(self.score(rows, keep))
        return blend_risks(scored_df, *get_score_range(scored_df))
