"""Streaming scoring, plus a separate job that retrains the models as labelled windows accumulate.

The jobs share only a directory. The scorer persists incoming windows and uses the latest published model
version; the trainer reads those windows and publishes new versions. Training therefore never blocks
scoring, and a training failure does not affect it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultcast import storage
from faultcast.models.scaler import get_feature_names
from faultcast.models.scoring import (
    RISK_COLUMNS,
    RiskModels,
    blend_risks,
    get_score_range,
)
from faultcast.plans.dataset import Dataset
from faultcast.plans.train import fit_and_save
from faultcast.schema import double_fields_ddl
from faultcast.session import run_in_parallel, create_local_df
from faultcast.settings import Settings
from faultcast.streaming.job import IncrementalJob
from faultcast.streaming.tables import BatchLog


class ModelVersion(NamedTuple):
    """Metadata for a model pair: its path, the window count and last batch at training time, and its anomaly range."""

    number: int
    models: str
    n_windows: int
    last_batch: int
    anomaly_range: Sequence[float]


class Versions:
    """Registry of model versions in a scorer's directory. A version is visible only after both models are saved."""

    _SCHEMA = "number int, models string, n_windows bigint, last_batch bigint, anomaly_range array<double>"

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._log = BatchLog(spark, f"{folder}/versions", self._SCHEMA)

    def publish(
        self,
        version_number: int,
        models: str,
        n_windows: int,
        last_batch: int,
        calibration_df: DataFrame,
    ) -> ModelVersion:
        scored_df = RiskModels.load(self._spark, models).score(calibration_df, [])
        version = ModelVersion(
            version_number, models, n_windows, last_batch, get_score_range(scored_df)
        )
        self._log.write(
            create_local_df(self._spark, [version], self._SCHEMA), version_number
        )
        return version

    def all(self) -> list[ModelVersion]:
        """Return all versions, oldest first. Window counts grow geometrically, so there are few versions to collect."""
        return sorted(
            ModelVersion(*row) for row in self._log.read().drop("batch").collect()
        )


class StreamingScorer(IncrementalJob):
    """Scores each batch of labelled windows with the latest models that were not trained on it.

    Version 0 uses the models at ``initial_models_dir``, with the anomaly range calibrated on ``history_df``. Incoming
    windows must have the same columns. A window's risk scores depend on the model version, not on its batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        initial_models_dir: str,
        history_df: DataFrame,
    ):
        super().__init__(spark, folder)
        self.versions = Versions(spark, folder)
        self._windows = BatchLog(
            spark, f"{folder}/windows", history_df.schema.toNullable().toDDL()
        )
        passthrough_schema = history_df.drop(
            *get_feature_names(history_df)
        ).schema.toNullable()
        self._keep = passthrough_schema.names
        self._scores = BatchLog(
            spark,
            f"{folder}/table",
            f"{passthrough_schema.toDDL()}, {double_fields_ddl(RISK_COLUMNS)}, model_version int",
        )
        if not self.versions.all():
            storage.write_json(spark, f"{folder}/schema.json", self._windows.schema)
            self.versions.publish(0, initial_models_dir, 0, -1, history_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._windows.write(batch_df, batch_id)
        # A batch replayed after a crash may already have been used to train a newer version.
        active_version = [
            version for version in self.versions.all() if version.last_batch < batch_id
        ][-1]
        scored_df = RiskModels.load(self.spark, active_version.models).score(
            self._windows.read([batch_id]), self._keep
        )
        risks_df = blend_risks(scored_df, *active_version.anomaly_range)
        self._scores.write(
            risks_df.withColumn("model_version", F.lit(active_version.number)), batch_id
        )

    def table(self) -> DataFrame:
        return self._scores.read().drop("batch")


@dataclass(frozen=True)
class Retrainer:
    """Retrains both models of the scorer in ``folder`` on all its windows. Safe to rerun, but not concurrently.

    Retraining is due once the window count has grown by the fraction ``growth`` and by at least ``least_new_windows``.
    This geometric schedule keeps the total training cost linear in the data size.
    """

    spark: SparkSession
    folder: str
    settings: Settings = Settings()
    least_new_windows: int = 100
    growth: float = 0.75

    def refresh(self) -> ModelVersion | None:
        """Train and publish a new version if one is due. If training fails, the current version remains active."""
        registry = Versions(self.spark, self.folder)
        if not (published := registry.all()):
            raise FileNotFoundError(f"no scorer has been started in {self.folder}")
        active_version = published[-1]
        schema = storage.read_json(self.spark, f"{self.folder}/schema.json")
        window_log = BatchLog(self.spark, f"{self.folder}/windows", schema)
        batch_ids = window_log.batch_ids()
        n_new = window_log.read(
            [batch_id for batch_id in batch_ids if batch_id > active_version.last_batch]
        ).count()
        if n_new < max(
            self.least_new_windows, self.growth * active_version.n_windows, 1
        ):
            return None
        windows_df = window_log.read(batch_ids).drop("batch")
        models_dir = f"{self.folder}/models/{active_version.number + 1}"
        train = partial(
            fit_and_save,
            Dataset(windows_df, get_feature_names(windows_df)),
            models=models_dir,
            reports=models_dir,
        )
        model_settings = (self.settings.classifier, self.settings.autoencoder)
        run_in_parallel(
            self.spark, [partial(train, settings) for settings in model_settings]
        )
        return registry.publish(
            active_version.number + 1,
            models_dir,
            active_version.n_windows + n_new,
            batch_ids[-1],
            windows_df,
        )
