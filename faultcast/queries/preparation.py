"""Queries that split and scale the stored windows for training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultcast.models import splits
from faultcast.models.scaler import get_feature_names, train_scaler
from faultcast.schema import LABEL
from faultcast.settings import AutoencoderSettings
from faultcast.sources.files import write_table
from faultcast.sources.landed import LandedTables
from faultcast.storage import new_work_folder


def _split_history(spark: SparkSession, folder: str) -> DataFrame:
    return splits.split_by_time(LandedTables(spark, folder).history())


def time_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split windows by time: the latest 30% of distinct timestamps for test, the preceding 20% for validation."""
    return _split_history(spark, folder).select("row_no", "window_start", "split")


def random_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return a seeded random split (exactly 30% test, 20% validation), for data that cannot be split by time."""
    return splits.split_at_random(LandedTables(spark, folder).history()).select(
        "row_no", "split"
    )


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each split's time range and class counts, and the positive (crisis) class weight used in training."""
    return splits.balance_by_split(_split_history(spark, folder))


def normal_windows_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return the anomaly model's input windows with their split, flagging any fallback to all windows."""
    windows_df, used_all = splits.normal_windows(LandedTables(spark, folder).history())
    return splits.split_by_time(windows_df, AutoencoderSettings.split).select(
        "row_no", "window_start", "split", F.lit(used_all).alias("used_all")
    )


def scaler_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each feature's mean and scale on the training set, save them in input order, and return them."""
    split_df = _split_history(spark, folder)
    scaler_df = train_scaler(split_df, get_feature_names(split_df)).to_frame(spark)
    write_table(
        scaler_df.coalesce(1), f"{new_work_folder(spark, 'models')}/scaler.parquet"
    )
    return scaler_df


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each window's model input vector, standardized with a scaler fitted on the training set only."""
    split_df = _split_history(spark, folder)
    scaler = train_scaler(split_df, get_feature_names(split_df))
    return split_df.select(
        "row_no", "split", LABEL, scaler.standardized().alias("features")
    )
