"""Feature vectors and their standardization."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from faultcast.functions.sql import aggregate, double_array, double_literal, quoted
from faultcast.models.inputs import InputLayout, Matrix, SlotMatrix
from faultcast.models.splits import TRAIN, part
from faultcast.schema import LABEL
from faultcast.session import create_local_df


def get_feature_names(df: DataFrame) -> tuple[str, ...]:
    """Return the numeric and boolean column names in schema order, excluding the row ID and the label."""
    candidates = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType | BooleanType)
    ]
    return tuple(name for name in candidates if name not in ("row_no", LABEL))


def _compute_region_means(df: DataFrame, regions: Sequence[str]) -> list[float]:
    """Return the mean of each region's indicator."""
    counts = dict(df.groupBy("region").count().collect())
    n_rows = sum(counts.values())
    return [counts.get(region, 0) / n_rows for region in regions]


@dataclass(frozen=True)
class Scaler:
    """Maps each feature to ``(x - mean) / scale``. The order of ``features`` is a model's input order."""

    features: tuple[str, ...]
    mean: tuple[float, ...]
    scale: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Scaler":
        """Fit each feature's mean and population standard deviation. Constant features get a scale of 1."""
        layout = InputLayout.of(df, features)
        exploded_df = df.selectExpr(
            f"posexplode({double_array(layout.columns)}) AS (slot, x)"
        )
        aggregations = {
            "mean": "if(min(x) = max(x), min(x), avg(x))",
            "scale": "if(min(x) = max(x), 1D, stddev_pop(x))",
            "complete": "every(coalesce(abs(x) < double('inf'), false))",
        }
        stats = sorted(aggregate(exploded_df, ["slot"], aggregations).collect())
        if invalid_features := [
            features[row.slot] for row in stats if not row.complete
        ]:
            raise ValueError(
                f"features with null, NaN or infinite values: {', '.join(invalid_features)}"
            )
        if not stats:
            return cls(tuple(features), (0.0,) * len(features), (1.0,) * len(features))
        region_means = (
            _compute_region_means(df, layout.regions) if layout.regions else []
        )
        region_scales = [math.sqrt(mean * (1 - mean)) or 1.0 for mean in region_means]
        means = [row.mean for row in stats] + region_means
        scales = [row.scale for row in stats] + region_scales
        return cls(tuple(features), tuple(means), tuple(scales))

    def cut(self, index: int) -> tuple["Scaler", "Scaler"]:
        """Split into one scaler for the features before ``index`` and one for the rest."""
        slices = slice(index), slice(index, None)
        return tuple(
            Scaler(self.features[subset], self.mean[subset], self.scale[subset])
            for subset in slices
        )

    def standardized(self) -> Column:
        """Return an array column of the scaled features."""
        exprs = [
            f"(double({quoted(name)}) - {double_literal(mean)}) / {double_literal(scale)}"
            for name, mean, scale in zip(
                self.features, self.mean, self.scale, strict=True
            )
        ]
        return F.expr(f"array({', '.join(exprs)})")

    def standardize(self, matrix: Matrix) -> Matrix:
        mean = np.array(self.mean)
        scale = np.array(self.scale)
        return (
            matrix.standardized(mean, scale)
            if isinstance(matrix, SlotMatrix)
            else (matrix - mean) / scale
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = zip(
            self.features, range(len(self.features)), self.mean, self.scale, strict=True
        )
        return create_local_df(
            spark, rows, "feature string, slot int, mean double, scale double"
        )


def train_scaler(split_df: DataFrame, features: Sequence[str]) -> Scaler:
    """Fit a scaler on the training split only, to avoid data leakage from later rows."""
    return Scaler.fit(part(split_df, TRAIN), features)
