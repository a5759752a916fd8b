"""Queries for outage and crisis patterns and the signals correlated with them."""

from pyspark.sql import DataFrame, SparkSession

from faultcast.analysis import outages
from faultcast.analysis.log_patterns import compute_pattern_lift
from faultcast.analysis.signals import signal_columns
from faultcast.features.regions import region_from_indicators
from faultcast.operators import correlation
from faultcast.operators.grid import DEFAULT_GRID
from faultcast.plans.correlate import correlate
from faultcast.schema import LABEL
from faultcast.sources.landed import LandedTables
from faultcast.storage import new_work_folder


def outage_log_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Match each reported outage to the node's critical syslog events, if any, and report how soon they occurred."""
    tables = LandedTables(spark, folder)
    return outages.log_evidence(tables.outages(), tables.events())


def syslog_pattern_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each syslog message pattern's lift before or during outages, even if it has no known failure phrase."""
    tables = LandedTables(spark, folder)
    return compute_pattern_lift(tables.events(), tables.outages())


def outage_metric_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Compare metrics during outages with their non-outage baseline means, by outage cause."""
    tables = LandedTables(spark, folder)
    return outages.metric_patterns(tables.samples(), tables.outages())


def node_downtime(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each node's outages, downtime and availability over its reporting period, merging duplicate tickets."""
    tables = LandedTables(spark, folder)
    return outages.downtime(tables.samples(), tables.outages())


def site_shared_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find sites with concurrent node outages, which suggest a common cause such as a power or cable failure."""
    tables = LandedTables(spark, folder)
    return outages.shared_outages(
        tables.outages(), tables.sites(), tables.last_landing("telemetry", "outages")
    )


def crisis_rate_by_region_day(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the crisis window rate and affected nodes by region and day; a null key marks a total row."""
    return outages.crisis_rates(LandedTables(spark, folder).history())


def crisis_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Group consecutive crisis windows into episodes and return each episode's length and worst metric values."""
    return outages.episodes(
        LandedTables(spark, folder).history(), outages.WORST_READINGS
    ).select(
        "node_id",
        DEFAULT_GRID.start("first_window").alias("episode_start"),
        DEFAULT_GRID.end("last_window").alias("episode_end"),
        "n_windows",
        *outages.WORST_READINGS,
    )


def correlate_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Write the correlation report and return the 15 signals most strongly rank-correlated with the crisis label."""
    return correlate(
        spark,
        LandedTables(spark, folder).path("window_history"),
        new_work_folder(spark, "reports"),
    )


def spearman_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact Spearman correlation matrix of the signals, including the diagonal."""
    history = LandedTables(spark, folder).history()
    return correlation.spearman_matrix(history, signal_columns(history))


def approx_spearman_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate pairwise Spearman correlations among the signals and the label without sorting the rows."""
    history = LandedTables(spark, folder).history()
    matrix = correlation.sketched_spearman_matrix(
        history, [*signal_columns(history), LABEL]
    )
    return matrix.filter("feature_a < feature_b").select(
        "feature_a", "feature_b", "n_rows", "rho"
    )


def label_correlation_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each signal's Spearman correlation with the crisis label per region, to compare failure patterns."""
    history = LandedTables(spark, folder).history()
    history_with_region = history.withColumn("region", region_from_indicators(history))
    return correlation.spearman_with_label(
        history_with_region, ["region"], signal_columns(history), LABEL
    )


def node_metric_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the per-node Spearman correlation of latency with CPU load, throughput and packet loss."""
    metric_cols = ["cpu_pct", "throughput_mbps", "packet_loss_pct"]
    return correlation.spearman_by_group(
        LandedTables(spark, folder).samples(), "node_id", metric_cols, "latency_ms"
    )
