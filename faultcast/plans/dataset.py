"""Build the labelled window dataset from the interim tables, fully or incrementally by day, and read or export it."""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date, timedelta
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultcast import storage
from faultcast.features import regions
from faultcast.features.fusion import Excerpt, Fusion
from faultcast.features.labels import LabelRules
from faultcast.features.telemetry import PLAIN_ENCODING
from faultcast.functions.sql import aggregate, quoted
from faultcast.functions.times import DAY, MINUTE, timestamp_literal, utc_date
from faultcast.models.scaler import get_feature_names
from faultcast.operators.grid import DEFAULT_GRID, WindowGrid
from faultcast.plans.ingest import (
    INDEXES,
    SOURCES,
    TIME_AND_KEY,
    read_interim,
    read_manifest,
    read_outages,
    refresh_indexes,
)
from faultcast.schema import (
    EVENT_DAY,
    FLOW_FEATURES,
    LABEL,
    TELEMETRY_FEATURES,
    WINDOW_DAY,
    WINDOW_KEY,
)
from faultcast.session import run_in_parallel
from faultcast.settings import LabelSettings
from faultcast.sources.files import (
    is_parquet,
    read_table_metadata,
    read_table,
    overwrite_day_partitions,
    write_table,
)
from faultcast.sources.telemetry import samples_of
from faultcast.sources.versions import Versions, publish_json

DATASET = "dataset.parquet"
FEATURE_LIST = "feature_cols.json"
ADDRESS_MAP = "address_map.parquet"


class Dataset(NamedTuple):
    """Labelled windows and the ordered names of their model features."""

    rows: DataFrame
    features: tuple[str, ...]


class Period(NamedTuple):
    """A range of UTC dates from ``first`` to ``last``, inclusive."""

    first: date
    last: date

    def days(self) -> list[date]:
        if self.last < self.first:
            raise ValueError(f"the period ends before it begins: {self}")
        return [
            self.first + timedelta(n) for n in range((self.last - self.first).days + 1)
        ]

    def micros(self) -> tuple[int, int]:
        """Return the start and the exclusive end, in microseconds since the Unix epoch."""
        first, last = ((day - date(1970, 1, 1)).days for day in self)
        return first * DAY, (last + 1) * DAY


def _filter_to_period(
    df: DataFrame, time_col: str, period: Period, grid: WindowGrid
) -> DataFrame:
    """Filter to the rows that can fall in the period's windows: its days plus one window length."""
    start, end = period.micros()
    end += grid.size_minutes * MINUTE
    date_bounds = [
        F.date_from_unix_date(F.lit(micros // DAY)) for micros in (start, end - 1)
    ]
    return df.filter(
        F.col(EVENT_DAY).between(*date_bounds)
        & (F.col(time_col) < timestamp_literal(end))
    )


def _build_excerpt(
    spark: SparkSession, interim_dir: str, period: Period, grid: WindowGrid
) -> Excerpt:
    """Return each node's range of windows starting in the period, and all addresses, reading only the indexes."""
    node_days_df, addresses_df = (
        read_interim(spark, interim_dir, INDEXES[source])
        for source in ("telemetry", "flows")
    )
    bounds = {"first_ts": "min(first_ts)", "last_ts": "max(last_ts)"}
    spans_df = grid.spanning(
        aggregate(node_days_df.filter("node_id IS NOT NULL"), ["node_id"], bounds),
        *bounds,
    )
    first, end = (
        -(-micros // (grid.stride_minutes * MINUTE)) for micros in period.micros()
    )
    clamped = (
        f"greatest(first_window, {first}L) AS first_window",
        f"least(last_window, {end - 1}L) AS last_window",
    )
    return Excerpt(spans_df.selectExpr("node_id", *clamped), addresses_df)


def fuse_interim(
    spark: SparkSession,
    interim_dir: str,
    grid: WindowGrid = DEFAULT_GRID,
    period: Period | None = None,
) -> Fusion:
    """Build a :class:`Fusion` of the interim tables, optionally limited to windows that start in ``period``.

    A period does not change the feature values, but prunes the feeds to its day partitions and the next one.
    This relies on the indexes, so call :func:`refresh_indexes` first if they may be stale.
    """
    manifest = read_manifest(spark, interim_dir)

    def read_source(source: str) -> DataFrame | None:
        path = f"{interim_dir}/{source}.parquet"
        if source != "telemetry" and not storage.exists(
            spark, Versions.of(spark, path).current()
        ):
            return None
        df = read_table(spark, path)
        if (
            source != "telemetry"
            and not manifest["sources"].get(source, {}).get("rows_kept")
            and df.isEmpty()
        ):
            return None
        return (
            _filter_to_period(df, TIME_AND_KEY[source][0], period, grid)
            if period and source in TIME_AND_KEY
            else df
        )

    telemetry_df, flows_df, events_df, tickets_df, sites_df = run_in_parallel(
        spark, [partial(read_source, source) for source in SOURCES]
    )
    outages_df = None if tickets_df is None else read_outages(spark, interim_dir)
    if sites_df is not None and not {"node_id", "region"} <= set(sites_df.columns):
        sites_df = None
    excerpt = period and _build_excerpt(spark, interim_dir, period, grid)
    return Fusion(
        samples_of(telemetry_df),
        flows_df,
        events_df,
        outages_df,
        sites_df,
        grid,
        excerpt=excerpt,
    )


def window_days(
    spark: SparkSession, interim_dir: str, grid: WindowGrid = DEFAULT_GRID
) -> list[date]:
    """Return the sorted dates on which a window containing a sample can start."""
    index_df = read_table(
        spark, f"{interim_dir}/{INDEXES['telemetry']}.parquet"
    ).filter("node_id IS NOT NULL")
    lookback_df = index_df.withColumn(
        "reach",
        F.timestamp_micros(F.unix_micros("first_ts") - grid.size_minutes * MINUTE + 1),
    )
    days_df = lookback_df.select(
        F.explode(F.sequence(F.unix_date(utc_date("reach")), F.unix_date(EVENT_DAY)))
    ).distinct()
    return sorted(date(1970, 1, 1) + timedelta(day) for (day,) in days_df.collect())


def features_by_day(spark: SparkSession, interim_dir: str) -> DataFrame:
    """Compute features and reported crisis flags for all windows, processing each day independently.

    Columns from a missing source are filled with zeros.
    """
    defaults = {
        **dict.fromkeys((*TELEMETRY_FEATURES, *FLOW_FEATURES), "0D"),
        "in_outage": "0",
        "has_critical": "0",
    }

    def compute_features(period: Period | None) -> DataFrame:
        df = fuse_interim(spark, interim_dir, period=period).features()
        exprs = [
            name if name in df.columns else f"{default} AS {name}"
            for name, default in defaults.items()
        ]
        return df.selectExpr(*WINDOW_KEY, *exprs)

    refresh_indexes(spark, interim_dir)
    periods = [Period(day, day) for day in window_days(spark, interim_dir)] or [None]
    return reduce(
        DataFrame.union,
        run_in_parallel(
            spark, [partial(compute_features, period) for period in periods]
        ),
    )


def _to_storage_layout(df: DataFrame, indicators: Sequence[str]) -> DataFrame:
    if 0 < len(indicators) <= regions.MAX_INDICATOR_COLUMNS:
        df = regions.with_indicators(df, indicators).selectExpr(
            f"* EXCEPT ({LABEL})", LABEL
        )
    return df.withColumn(WINDOW_DAY, utc_date("window_start"))


def build_dataset(
    spark: SparkSession,
    interim_dir: str,
    processed_dir: str,
    grid: WindowGrid = DEFAULT_GRID,
    label_settings: LabelSettings = LabelSettings(),
) -> None:
    """Overwrite the dataset, its feature list and the address-to-node map in ``processed_dir``.

    An empty or missing optional source adds no features. If site data is available, the dataset includes the region
    name, and the feature list includes one indicator per region, in sorted order. The indicators are also written as
    columns if there are at most 1,000. The dataset is partitioned by ``window_day``.

    The feature names, grid and label thresholds are published with the data, so they stay consistent with it after
    a failure or rollback. The feature list file next to the dataset is a copy for other tools.
    """
    fusion = fuse_interim(spark, interim_dir, grid)
    has_regions = "region" in fusion.context.columns
    (df, rules), region_names, *_ = run_in_parallel(
        spark,
        [
            partial(fusion.fit_labels, label_settings.strict_loss),
            lambda: regions.get_distinct_regions(fusion.context) if has_regions else [],
            lambda: write_table(fusion.addresses, f"{processed_dir}/{ADDRESS_MAP}"),
            lambda: fusion.sites and fusion.sites.warn_of_repeats(),
        ],
    )
    indicators = regions.get_indicator_names(region_names)
    metadata = {
        "features": [*get_feature_names(df), *indicators],
        "grid": asdict(grid),
        "rules": rules.to_json(),
    }
    write_table(
        _to_storage_layout(df, indicators),
        f"{processed_dir}/{DATASET}",
        [WINDOW_DAY],
        metadata,
        **PLAIN_ENCODING,
    )
    publish_json(spark, f"{processed_dir}/{FEATURE_LIST}", metadata["features"])


def rebuild_days(
    spark: SparkSession, interim_dir: str, processed_dir: str, period: Period
) -> None:
    """Add or overwrite day partitions of an existing dataset, at a cost independent of the rest of its history.

    The grid, label thresholds and regions are reused from the last full build, so the partitions stay consistent
    with the existing data and models. A region added since then sets no indicator.

    A new day's samples also fall in the last windows of the previous day. In addition, a node's windows end before
    its last sample, so a node that resumes reporting after a gap can gain a window on the day the gap began.
    """
    if not (metadata := read_table_metadata(spark, f"{processed_dir}/{DATASET}")):
        raise FileNotFoundError(
            f"{processed_dir} holds no record of a full build: build the whole dataset first"
        )
    refresh_indexes(spark, interim_dir)
    fusion = fuse_interim(spark, interim_dir, WindowGrid(**metadata["grid"]), period)
    df = fusion.labelled(LabelRules.from_json(metadata["rules"]))
    output_df = _to_storage_layout(
        df,
        [
            name
            for name in metadata["features"]
            if name.startswith(regions.INDICATOR_PREFIX)
        ],
    )
    overwrite_day_partitions(
        output_df,
        f"{processed_dir}/{DATASET}",
        WINDOW_DAY,
        period.days(),
        **PLAIN_ENCODING,
    )


def read_dataset(spark: SparkSession, path: str) -> Dataset:
    """Read a directory written by :func:`build_dataset`, or a standalone ``.parquet`` table of labelled windows.

    If the table metadata has no feature names, fall back to the directory's feature list or, for a standalone
    table, to its numeric and boolean columns.
    """
    table_path = path if is_parquet(path) else f"{path}/{DATASET}"
    df = read_table(spark, table_path)
    features = read_table_metadata(spark, table_path).get("features")
    if features is None:
        features = (
            get_feature_names(df)
            if is_parquet(path)
            else storage.read_json(spark, f"{path}/{FEATURE_LIST}")
        )
    return Dataset(df, tuple(features))


def export_dataset(dataset: Dataset, paths: Sequence[str]) -> DataFrame:
    """Write the dataset to each path, in the format given by its extension, and return control totals.

    The totals per format and node are computed by reading the exports back, so data loss shows up as a
    mismatch.
    """
    spark = dataset.rows.sparkSession
    magnitude = " + ".join(f"abs(double({quoted(name)}))" for name in dataset.features)

    def round_trip(path: str) -> DataFrame:
        write_table(dataset.rows, path)
        file_format = "parquet" if is_parquet(path) else "csv"
        return read_table(spark, path, dataset.rows.schema).selectExpr(
            f"'{file_format}' AS file_format",
            "node_id",
            "window_start",
            LABEL,
            f"{magnitude} AS magnitude",
        )

    exported_df = reduce(
        DataFrame.union,
        run_in_parallel(spark, [partial(round_trip, path) for path in paths]),
    )
    aggs = {
        "n_rows": "count(*)",
        "n_crisis": f"count_if({LABEL} = 1)",
        "first_window": "min(window_start)",
        "last_window": "max(window_start)",
        "feature_total": "sum(magnitude)",
    }
    return aggregate(exported_df, ["file_format", "node_id"], aggs)
