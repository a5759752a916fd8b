"""Model persistence in Parquet. The format is portable and safe to load because it contains no executable code."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

from faultcast.models.network import Architecture
from faultcast.models.scaler import Scaler
from faultcast.session import create_local_df
from faultcast.sources.files import is_parquet, write_table
from faultcast.sources.versions import Versions
from faultcast.storage import exists

CLASSIFIER = "classifier"
AUTOENCODER = "autoencoder"

SCHEMA = (
    "model_name string, feature_cols array<string>, scaler_mean array<double>, scaler_scale array<double>, "
    "layers array<struct<weight: array<array<double>>, bias: array<double>, relu: boolean>>, settings string"
)


@dataclass(frozen=True, eq=False)
class Model:
    """A trained network with its feature scaler and training settings."""

    name: str
    scaler: Scaler
    architecture: Architecture
    parameters: np.ndarray
    settings: Mapping = field(default_factory=dict)

    @classmethod
    def from_row(cls, row: Row) -> "Model":
        widths = (len(row.feature_cols), *[len(layer.bias) for layer in row.layers])
        return cls(
            row.model_name,
            Scaler(
                tuple(row.feature_cols), tuple(row.scaler_mean), tuple(row.scaler_scale)
            ),
            Architecture(widths, tuple(layer.relu for layer in row.layers)),
            np.concatenate(
                [np.append(layer.weight, layer.bias) for layer in row.layers]
            ),
            json.loads(row.settings or "{}"),
        )

    def output(self, scaled_features: np.ndarray) -> np.ndarray:
        return self.architecture.forward(self.parameters, scaled_features)


def save_model(spark: SparkSession, model: Model, model_dir: str) -> None:
    """Write the model to ``<model_dir>/<name>.parquet``, overwriting any existing model with that name."""
    layer_params = model.architecture.layers(model.parameters)
    layers = [
        {"weight": weight.tolist(), "bias": bias.tolist(), "relu": relu}
        for (weight, bias), relu in zip(
            layer_params, model.architecture.relu, strict=True
        )
    ]
    scaler = model.scaler
    row = (
        model.name,
        scaler.features,
        scaler.mean,
        scaler.scale,
        layers,
        json.dumps(model.settings),
    )
    write_table(
        create_local_df(spark, [row], SCHEMA), f"{model_dir}/{model.name}.parquet"
    )


def load_models(spark: SparkSession, path: str, *names: str) -> list[Model | None]:
    """Load models by name from a model directory or a single ``.parquet`` table, with None for missing models."""
    table_paths = (
        [path] if is_parquet(path) else [f"{path}/{name}.parquet" for name in names]
    )
    models_by_name = {}
    current_paths = [
        Versions.of(spark, table_path).current() for table_path in table_paths
    ]
    if table_paths := [
        table_path for table_path in current_paths if exists(spark, table_path)
    ]:
        models_df = (
            spark.read.schema(SCHEMA)
            .parquet(*table_paths)
            .filter(F.col("model_name").isin(*names))
        )
        models_by_name = {
            row.model_name: Model.from_row(row) for row in models_df.collect()
        }
    return [models_by_name.get(name) for name in names]


def load_model(spark: SparkSession, path: str, name: str) -> Model | None:
    return load_models(spark, path, name)[0]
