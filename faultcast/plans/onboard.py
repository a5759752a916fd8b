"""Onboarding job: build labelled windows from a collector with its own column names and timestamp formats."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from faultcast import storage
from faultcast.features.fusion import Fusion
from faultcast.features.labels import MetricRule
from faultcast.operators.grid import DEFAULT_GRID, WindowGrid
from faultcast.plans.dataset import FEATURE_LIST
from faultcast.plans.ingest import MANIFEST, Feed, read_interim
from faultcast.schema import FLOW_FEATURES, TELEMETRY_FEATURES
from faultcast.session import run_in_parallel
from faultcast.settings import LabelSettings
from faultcast.sources.columns import FeedColumns
from faultcast.sources.files import read_raw_csv, read_table, write_table
from faultcast.sources.flows import flows_of
from faultcast.sources.telemetry import samples_of
from faultcast.sources.tickets import outages_of
from faultcast.sources.versions import publish_json

WINDOWS = "windows.parquet"

# Feed name -> (function that selects its valid rows, required columns).
_FEEDS = {
    "telemetry": (samples_of, {"node_id", "ts"}),
    "flows": (flows_of, {"start_time", "src_addr"}),
    "outages": (outages_of, {"node_id", "start_ts", "end_ts"}),
}


@dataclass(frozen=True)
class Collector:
    """Format settings for a collector's feeds. ``multiline`` lists the feeds whose quoted fields may contain newlines.

    See :func:`faultcast.functions.times.read_time` for ``time_formats``.
    """

    columns: FeedColumns = FeedColumns()
    time_formats: Sequence[str] | None = None
    multiline: Sequence[str] = ("outages",)

    def feed(self, spark: SparkSession, path: str, source: str) -> Feed:
        select_valid_rows, required_cols = _FEEDS[source]
        df = self.columns.standard(
            read_raw_csv(spark, path, multiline=source in self.multiline)
        )
        if missing_cols := sorted(required_cols - set(df.columns)):
            raise ValueError(f"{path} has no column for: {', '.join(missing_cols)}")
        return Feed([path], df, partial(select_valid_rows, formats=self.time_formats))


def onboard(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str,
    collector: Collector = Collector(),
    grid: WindowGrid = DEFAULT_GRID,
    label_settings: LabelSettings = LabelSettings(),
) -> DataFrame:
    """Build windows labelled by tickets and by metrics from ``telemetry.csv``, ``flows.csv`` and ``outages.csv``.

    Writes and returns the windows, and writes their feature list and a manifest of read and retained row counts.
    All metrics are optional: a missing metric has no statistics and is treated as 0 for its slope and in the
    metric rule. Flow sizes, durations and labels are also optional.
    """

    def ingest_source(source: str) -> dict:
        feed = collector.feed(spark, f"{raw_dir}/{source}.csv", source)
        return feed.write(partial(write_table, path=f"{output_dir}/{source}.parquet"))

    counts = dict(
        zip(
            _FEEDS,
            run_in_parallel(
                spark, [partial(ingest_source, source) for source in _FEEDS]
            ),
            strict=True,
        )
    )
    publish_json(spark, f"{output_dir}/{MANIFEST}", {"sources": counts})
    samples_df, flows_df, outages_df = (
        read_interim(spark, output_dir, source) for source in _FEEDS
    )
    fusion = Fusion(
        samples_df,
        flows_df,
        outages=outages_df,
        grid=grid,
        names=("n_samples", *TELEMETRY_FEATURES),
    )
    windows_df = storage.spool(fusion.features())
    metric_label = (
        MetricRule.fit(windows_df, label_settings.strict_loss).fires().cast("int")
    )
    labelled_df = collector.columns.restored(
        windows_df.withColumn("metric_label", metric_label)
    )
    write_table(labelled_df, f"{output_dir}/{WINDOWS}")
    features = [
        name
        for name in (*TELEMETRY_FEATURES, *FLOW_FEATURES)
        if name in windows_df.columns
    ]
    publish_json(spark, f"{output_dir}/{FEATURE_LIST}", features)
    return read_table(spark, f"{output_dir}/{WINDOWS}", labelled_df.schema)
