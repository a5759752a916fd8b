"""Queries that train models on the stored windows. Each query also saves the model it trains."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultcast.models.scoring import classify, reconstruct
from faultcast.models.store import AUTOENCODER, CLASSIFIER, load_model
from faultcast.plans import experiments, train
from faultcast.plans.dataset import Dataset, read_dataset
from faultcast.plans.diagnose import diagnose
from faultcast.plans.forecast import train_forecaster
from faultcast.schema import LABEL
from faultcast.session import run_in_parallel, create_local_df
from faultcast.settings import ClassifierSettings
from faultcast.sources.landed import LandedTables
from faultcast.storage import new_work_folder


def _history_path(spark: SparkSession, folder: str) -> str:
    return LandedTables(spark, folder).path("window_history")


def _load_history(spark: SparkSession, folder: str) -> Dataset:
    return read_dataset(spark, _history_path(spark, folder))


def train_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train the crisis classifier and return each window's split and the saved model's predicted probability."""
    work_dir = new_work_folder(spark, "classifier")
    result = train.train_classifier(
        spark, _history_path(spark, folder), f"{work_dir}/models", f"{work_dir}/reports"
    )
    keep_cols = ["row_no", "split", LABEL]
    scored_df = classify(
        result.rows, load_model(spark, f"{work_dir}/models", CLASSIFIER), keep_cols
    )
    return scored_df.select(
        *keep_cols,
        F.lit(result.pos_weight).cast("double").alias("pos_weight"),
        "probability",
    )


def train_autoencoder(spark: SparkSession, folder: str) -> DataFrame:
    """Train the autoencoder and return each window's anomaly score from the saved model, with a baseline error.

    Crisis windows are excluded from training and have the split ``unused``.
    """
    work_dir = new_work_folder(spark, "autoencoder")
    result = train.train_autoencoder(
        spark, _history_path(spark, folder), f"{work_dir}/models", f"{work_dir}/reports"
    )
    scored_df = reconstruct(
        result.rows,
        load_model(spark, f"{work_dir}/models", AUTOENCODER),
        ["row_no", "split"],
    )
    return scored_df.select("row_no", "split", "baseline_error", "anomaly_score")


def classifier_resume_training(spark: SparkSession, folder: str) -> DataFrame:
    """Return the per-epoch losses of an uninterrupted run and of a run stopped after two epochs and resumed.

    The second run resumes from its checkpoint alone, so the loss histories match if the checkpoint is complete.
    """
    dataset = _load_history(spark, folder)

    def run_training(run_name: str, stop_epochs: list[int | None]) -> list[tuple]:
        work_dir = new_work_folder(spark, run_name)
        for stop_after in stop_epochs:
            result = train.fit_and_save(
                dataset,
                ClassifierSettings(),
                f"{work_dir}/models",
                f"{work_dir}/reports",
                f"{work_dir}/state",
                stop_after,
            )
        return [
            (
                run_name,
                epoch,
                result.n_train,
                result.n_validation,
                *losses,
                epoch == result.progress.best_epoch,
            )
            for epoch, losses in enumerate(
                result.progress.history if result.progress else (), start=1
            )
        ]

    uninterrupted, resumed = run_in_parallel(
        spark,
        [
            partial(run_training, "straight", [None]),
            partial(run_training, "resumed", [2, None]),
        ],
    )
    schema = (
        "run_name string, epoch int, n_train bigint, n_validation bigint, "
        "train_loss double, val_loss double, is_best boolean"
    )
    return create_local_df(spark, uninterrupted + resumed, schema)


def classifier_warm_start(spark: SparkSession, folder: str) -> DataFrame:
    """Fine-tune the saved classifier on the stored windows for ten exact gradient steps and return the losses."""
    classifier = load_model(
        spark, LandedTables(spark, folder).path("saved_models"), CLASSIFIER
    )
    return experiments.warm_start(
        _load_history(spark, folder), classifier, new_work_folder(spark, "models")
    )


def linear_classifier_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a logistic regression and return its weights, as an interpretable baseline for the neural network."""
    return experiments.linear_baseline(
        _load_history(spark, folder), new_work_folder(spark, "models")
    )


def classifier_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest on the last three fifths of the history, scoring each fold with a classifier trained on earlier data."""
    return experiments.backtest(
        _load_history(spark, folder), new_work_folder(spark, "reports"), keep=["row_no"]
    )


def classifier_config_search(spark: SparkSession, folder: str) -> DataFrame:
    """Grid search three network sizes and two learning rates, saving the model with the lowest validation loss."""
    return experiments.search_settings(
        _load_history(spark, folder), new_work_folder(spark, "models")
    ).selectExpr(
        "if(size(hidden) = 0, 'none', array_join(CAST(hidden AS array<string>), ',')) AS hidden",
        "int(round(learning_rate * 1000)) AS rate_thousandths",
        "n_parameters",
        "n_train",
        "epochs_run",
        "best_epoch",
        "val_loss",
        "chosen",
        "test_roc_auc",
    )


def classifier_shard_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Train the classifier sequentially and with 4 and 16 shards, to check that sharding preserves model quality."""
    return experiments.compare_shard_counts(_load_history(spark, folder))


def forecast_next_window(spark: SparkSession, folder: str) -> DataFrame:
    """Train a forecaster and return, for each normal window, the probability of a crisis window five minutes later."""
    history_path = LandedTables(spark, folder).path("window_history")
    work_dir = new_work_folder(spark, "forecaster")
    return train_forecaster(spark, history_path, work_dir, work_dir).select(
        "row_no", "split", "next_crisis", "probability"
    )


def diagnose_outage_cause(spark: SparkSession, folder: str) -> DataFrame:
    """Train a root cause classifier (congestion, CPU spike, link flap) and predict the cause of each outage window."""
    tables = LandedTables(spark, folder)
    work_dir = new_work_folder(spark, "diagnoser")
    return diagnose(tables.samples(), tables.outages(), work_dir, work_dir)
