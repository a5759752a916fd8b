"""Classifier experiments: warm start, linear baseline, backtest, hyperparameter search and shard count comparison."""

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast import storage
from faultcast.models import metrics
from faultcast.models.full_batch import fine_tune_classifier, fit_linear_classifier
from faultcast.models.scaler import train_scaler
from faultcast.models.scoring import align_features, classify
from faultcast.models.splits import (
    MIN_TIMESTAMPS,
    TEST,
    TRAIN,
    VALIDATION,
    Timeline,
    part,
    split_by_time,
)
from faultcast.models.store import CLASSIFIER, Model, load_model, save_model
from faultcast.models.training import Trainer, TrainingData, training_data
from faultcast.plans.dataset import Dataset
from faultcast.schema import LABEL
from faultcast.session import run_in_parallel, create_local_df
from faultcast.settings import ClassifierSettings
from faultcast.sources.versions import publish_json


def warm_start(
    dataset: Dataset,
    classifier: Model | None,
    models: str,
    n_updates: int = 10,
    learning_rate: float = 0.001,
) -> DataFrame:
    """Fine-tune a classifier on new windows, reusing its scaler, and return train and validation loss per step.

    The model with the lowest validation loss is saved to ``models``, which must not already contain a classifier.
    """
    spark = dataset.rows.sparkSession
    if load_model(spark, models, CLASSIFIER):
        raise FileExistsError(
            f"{models} already holds a classifier; a warm start never replaces one"
        )
    steps = []
    if classifier:
        df = align_features(split_by_time(dataset.rows), classifier.scaler.features)
        with training_data(df, classifier.scaler, dtype=np.float64) as data:
            steps = (
                list(fine_tune_classifier(classifier, data, n_updates, learning_rate))
                if data.train.n_rows
                else []
            )
    if steps:
        best = min(
            steps,
            key=lambda step: (
                step.train_loss
                if step.validation_loss is None
                else step.validation_loss
            ),
        )
        save_model(spark, best.model, models)
    losses = [
        (i, step.train_loss, step.validation_loss) for i, step in enumerate(steps)
    ]
    return create_local_df(
        spark, losses, "step int, train_loss double, val_loss double"
    )


def linear_baseline(dataset: Dataset, models: str, penalty: float = 0.005) -> DataFrame:
    """Fit and save a classifier with no hidden layers, and return the weight of each term.

    Features are standardized, so the weights are comparable. The result is empty if the training data has only
    one class.
    """
    spark = dataset.rows.sparkSession
    df = split_by_time(dataset.rows)
    terms = []
    with training_data(
        df, train_scaler(df, dataset.features), dtype=np.float64
    ) as data:
        if 0 < data.train.n_positive < data.train.n_rows:
            model, objective = fit_linear_classifier(data, penalty)
            save_model(spark, model, models)
            weights = zip(
                [*dataset.features, "intercept"], model.parameters.tolist(), strict=True
            )
            terms = [(term, weight, objective) for term, weight in weights]
    return create_local_df(spark, terms, "term string, weight double, objective double")


def backtest(
    dataset: Dataset,
    reports: str,
    keep: Sequence[str],
    settings: ClassifierSettings = ClassifierSettings(),
    n_periods: int = 5,
) -> DataFrame:
    """Run a walk-forward backtest over equal periods, scoring each with a classifier fitted only on earlier ones.

    Scoring starts at the third period, using the previous period for validation and all earlier ones for training.
    Returns the ``keep`` columns of the scored rows with their ``fold``, and writes per-fold metrics.
    """
    spark = dataset.rows.sparkSession
    timeline = Timeline(dataset.rows)
    cutoff_conditions = []
    if len(timeline) >= max(MIN_TIMESTAMPS, n_periods):
        cutoff_conditions = [
            timeline.from_position(math.ceil(len(timeline) * i / n_periods))
            for i in range(1, n_periods)
        ]
    df = dataset.rows.withColumn(
        "fold",
        sum((condition.cast("int") for condition in cutoff_conditions), F.lit(0)),
    )

    def score_fold(fold: int) -> DataFrame:
        split_col = F.when(F.col("fold") < fold - 1, TRAIN).when(
            F.col("fold") == fold - 1, VALIDATION
        )
        split_df = df.withColumn("split", split_col)
        classifier, n_train = None, 0
        if cutoff_conditions:
            with training_data(
                split_df, train_scaler(split_df, dataset.features), settings.schedule
            ) as data:
                trainer = Trainer.of(data, settings)
                classifier, n_train = (
                    trainer.best_model(trainer.run()),
                    data.train.n_rows,
                )
        scored_df = classify(
            df.filter(F.col("fold") == fold), classifier, [*keep, "fold", LABEL]
        )
        return scored_df.selectExpr(
            *keep, "fold", LABEL, f"{n_train}L AS n_train", "probability"
        )

    fold_dfs = run_in_parallel(
        spark, [partial(score_fold, fold) for fold in range(2, n_periods)]
    )
    scored_df = storage.materialize(reduce(DataFrame.union, fold_dfs))
    summary_df = metrics.summarize_metrics(
        metrics.count_by_score(scored_df, "probability", ["fold"]), ["fold"]
    )
    report = [row.asDict() for row in sorted(summary_df.collect())]
    publish_json(spark, f"{reports}/classifier_backtest.json", report)
    return scored_df


class _Candidate(NamedTuple):
    """The result of a training run. Field order determines how candidates are ranked."""

    val_loss: float
    n_parameters: int
    learning_rate: float
    hidden: tuple[int, ...]
    epochs_run: int
    best_epoch: int


def _train_candidate(
    data: TrainingData, settings: ClassifierSettings
) -> tuple[_Candidate, Model]:
    trainer = Trainer.of(data, settings)
    progress = trainer.run()
    candidate = _Candidate(
        progress.best_loss,
        trainer.architecture.n_parameters,
        settings.schedule.learning_rate,
        settings.hidden,
        len(progress.history),
        progress.best_epoch,
    )
    return candidate, trainer.best_model(progress)


def _test_roc_auc(df: DataFrame, classifier: Model) -> float | None:
    scored_df = classify(part(df, TEST), classifier, [LABEL])
    return (
        metrics.summarize_metrics(metrics.count_by_score(scored_df, "probability"))
        .first()
        .roc_auc
    )


def search_settings(
    dataset: Dataset,
    models: str,
    hidden_layer_sizes: Sequence[tuple[int, ...]] = ((256, 128), (64,), ()),
    learning_rates: Sequence[float] = (0.001, 0.01),
    base_settings: ClassifierSettings = ClassifierSettings(),
) -> DataFrame:
    """Run a grid search over hidden layer sizes and learning rates, and save the best classifier.

    Selects the lowest validation loss, breaking ties by fewer parameters and then lower learning rate. Only the
    selected model is evaluated on the test split. All candidates share one set of shards and train in parallel.
    """
    spark = dataset.rows.sparkSession
    schema = (
        "val_loss double, n_parameters bigint, learning_rate double, hidden array<int>, epochs_run int, "
        "best_epoch int, n_train bigint, chosen boolean, test_roc_auc double"
    )
    param_grid = [
        replace(
            base_settings,
            hidden=hidden,
            schedule=replace(base_settings.schedule, learning_rate=learning_rate),
        )
        for hidden, learning_rate in product(hidden_layer_sizes, learning_rates)
    ]
    df = split_by_time(dataset.rows, base_settings.split, base_settings.schedule.seed)
    with training_data(
        df, train_scaler(df, dataset.features), base_settings.schedule
    ) as data:
        if not data.train.n_rows:
            return create_local_df(spark, [], schema)
        candidates = dict(
            run_in_parallel(
                spark,
                [partial(_train_candidate, data, settings) for settings in param_grid],
            )
        )
    best = min(candidates)
    save_model(spark, candidates[best], models)
    roc_auc = _test_roc_auc(df, candidates[best])
    results = [
        (*run, data.train.n_rows, run == best, roc_auc if run == best else None)
        for run in candidates
    ]
    return create_local_df(spark, results, schema)


def compare_shard_counts(
    dataset: Dataset,
    shard_counts: Sequence[int] = (1, 4, 16),
    base_settings: ClassifierSettings = ClassifierSettings(),
) -> DataFrame:
    """Train the classifier once per shard count to measure how data-parallel training affects model quality.

    One shard means sequential training. Returns each run's sharding configuration, validation loss and test ROC AUC.
    """
    spark = dataset.rows.sparkSession
    df = split_by_time(dataset.rows, base_settings.split, base_settings.schedule.seed)
    scaler = train_scaler(df, dataset.features)

    def run_trial(n_shards: int) -> tuple | None:
        settings = replace(
            base_settings, schedule=replace(base_settings.schedule, shards=n_shards)
        )
        with training_data(df, scaler, settings.schedule) as data:
            if not data.train.n_rows:
                return None
            candidate, model = _train_candidate(data, settings)
        return (
            *data.train.division,
            candidate.best_epoch,
            candidate.val_loss,
            _test_roc_auc(df, model),
        )

    schema = (
        "n_shards int, team_size int, step_rows int, mixes_per_epoch int, block_momentum double, "
        "best_epoch int, val_loss double, test_roc_auc double"
    )
    return create_local_df(
        spark,
        filter(
            None,
            run_in_parallel(
                spark, [partial(run_trial, count) for count in shard_counts]
            ),
        ),
        schema,
    )
