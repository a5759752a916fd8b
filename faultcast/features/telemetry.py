"""Statistics and trends of the six metrics per node and window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from faultcast.operators.blocks import (
    BLOCK_KEY,
    Partitioner,
    block_key,
    explode_blocks,
    pack_windows,
    sampled_blocks,
    unpack_window,
)
from faultcast.operators.grid import DEFAULT_GRID, WindowGrid
from faultcast.operators.hopping import aggregate_windows
from faultcast.operators.joins import Lookup
from faultcast.operators.panes import Moment, window_moments
from faultcast.operators.quantiles import Quantile
from faultcast.schema import METRICS, TELEMETRY_FEATURES, TRENDED_METRICS
from faultcast.sources.columns import FeedColumns

# At this many windows per sample or more, merging pane aggregates is cheaper than copying the sample into each window.
_PANE_OVERLAP_THRESHOLD = 8

# Computed features have high cardinality, so Parquet would build a dictionary for each column only to discard it.
PLAIN_ENCODING = {
    f"parquet.enable.dictionary#{name}": "false"
    for name in TELEMETRY_FEATURES
    if not name.endswith(("_min", "_max"))
}
#: Writer options for tables that consist mostly of these features.
COMPACT_ENCODING = PLAIN_ENCODING | {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def _slope(metric: str) -> str:
    """Return SQL for the least-squares slope per second. Any null reading makes the trend unreliable and yields 0."""
    is_defined = f"count({metric}) = count(*) AND min(offset_s) < max(offset_s)"
    return f"if({is_defined}, covar_pop({metric}, offset_s) / var_pop(offset_s), 0D)"


def _get_feature_definitions(columns: Sequence[str]) -> dict[str, str | Quantile]:
    """Return all window aggregates that can be computed from the given columns, keyed by feature name."""
    definitions: dict[str, str | Quantile] = {"n_samples": "count(*)"}
    for metric in METRICS:
        if metric in columns:
            definitions[f"{metric}_mean"] = f"avg({metric})"
            definitions[f"{metric}_std"] = (
                f"if(min({metric}) = max({metric}), 0D, stddev_pop({metric}))"
            )
            definitions[f"{metric}_min"] = f"min({metric})"
            definitions[f"{metric}_max"] = f"max({metric})"
            definitions[f"{metric}_p95"] = Quantile(metric, 0.95)
    for metric in TRENDED_METRICS:
        definitions[f"{metric}_slope"] = _slope(metric) if metric in columns else "0D"
    return definitions


def _get_moment_definitions(columns: Sequence[str]) -> dict[str, Moment]:
    """Return the features from :func:`_get_feature_definitions` that can be merged from pane aggregates."""
    stats = ("mean", "std", "min", "max", "slope")
    definitions = {
        f"{metric}_{stat}": Moment(stat, metric)
        for metric in METRICS
        if metric in columns
        for stat in stats
    }
    return definitions | {"n_samples": Moment("rows")}


def assign_samples_to_blocks(samples: DataFrame, grid: WindowGrid) -> DataFrame:
    """Return each sample's node, timestamp and metrics, once per block with a window containing the sample."""
    metrics = [metric for metric in METRICS if metric in samples.columns]
    return explode_blocks(
        grid.holding(samples.selectExpr("node_id", "ts", *metrics))
    ).drop("first_window", "last_window")


def aggregate_block_features(
    block_samples: DataFrame,
    target_windows: Lookup,
    grid: WindowGrid,
    names: Sequence[str] = TELEMETRY_FEATURES,
    accuracy: int | None = None,
    partitioner: Partitioner | None = None,
    **extra_aggs: str,
) -> DataFrame:
    """Compute the named features and ``extra_aggs`` for the target windows; see :func:`aggregate_windows`.

    Statistics ignore nulls and are null if no values remain. Statistics for missing metric columns are omitted.
    If ``accuracy`` is set, percentiles come from a sketch with a relative rank error of at most ``1 / accuracy``.
    Windows merged from panes ignore ``partitioner``, so the result does not include its column.
    """
    definitions = _get_feature_definitions(block_samples.columns)
    selected = {
        name: definitions[name] for name in names if name in definitions
    } | extra_aggs
    if accuracy:
        selected = {
            name: agg.estimate(accuracy) if isinstance(agg, Quantile) else agg
            for name, agg in selected.items()
        }
    block_samples = block_samples.drop(
        *[
            metric
            for metric in METRICS
            if not any(name.startswith(metric) for name in selected)
        ]
    )
    mergeable = (
        _get_moment_definitions(block_samples.columns)
        if grid.overlap >= _PANE_OVERLAP_THRESHOLD
        else {}
    )
    moments = {name: mergeable[name] for name in selected if name in mergeable}
    sql_aggs = {
        name: agg
        for name, agg in selected.items()
        if isinstance(agg, str) and name not in moments
    }
    quantiles = {
        name: agg for name, agg in selected.items() if isinstance(agg, Quantile)
    }
    if not moments:
        windows = aggregate_windows(
            block_samples, target_windows, grid, sql_aggs, quantiles, partitioner
        )
    else:
        windows = window_moments(block_samples, target_windows, grid, moments)
        if sql_aggs or quantiles:
            packed_df = pack_windows(
                aggregate_windows(
                    block_samples, target_windows, grid, sql_aggs, quantiles
                ),
                [*sql_aggs, *quantiles],
                "rest",
            )
            windows = (
                windows.join(packed_df, BLOCK_KEY)
                .withColumn("rest", unpack_window("rest"))
                .select("*", "rest.*")
            )
    return windows.selectExpr(*block_key(windows), "window_no", *selected)


def build_window_features(
    samples: DataFrame,
    grid: WindowGrid = DEFAULT_GRID,
    names: Sequence[str] = TELEMETRY_FEATURES,
    accuracy: int | None = None,
    columns: FeedColumns = FeedColumns(),
) -> DataFrame:
    """Return the node, ``window_start`` and the named features for each node's non-empty windows."""
    samples = columns.standard(samples)
    target_windows = Lookup.of(sampled_blocks(samples, grid), BLOCK_KEY)
    windows = aggregate_block_features(
        assign_samples_to_blocks(samples, grid), target_windows, grid, names, accuracy
    )
    return columns.restored(grid.dated(windows, "* EXCEPT (block, node_id, window_no)"))


def fill_missing_features(windows: DataFrame) -> DataFrame:
    """Fill null telemetry features with 0, as the models and label rules expect."""
    return windows.selectExpr(
        *[
            f"coalesce({name}, 0D) AS {name}" if name in TELEMETRY_FEATURES else name
            for name in windows.columns
        ]
    )
