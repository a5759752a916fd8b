"""Crisis labels from four signals: outage tickets, critical log events, degraded metrics and botnet bursts."""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultcast.functions.sql import double_literal
from faultcast.operators.blocks import covered, explode_mask, flag, spine_blocks, spread
from faultcast.operators.grid import DEFAULT_GRID, WindowGrid
from faultcast.operators.quantiles import Quantile, table_quantiles
from faultcast.sources.columns import FeedColumns
from faultcast.sources.syslog import critical_events

METRIC_THRESHOLDS = {
    "latency": Quantile("latency_ms_p95", 0.95),
    "throughput": Quantile("throughput_mbps_mean", 0.10),
    "loss": Quantile("packet_loss_pct_mean", 0.95),
}
METRIC_RULE_FEATURES = tuple(quantile.column for quantile in METRIC_THRESHOLDS.values())
BURST_THRESHOLD = Quantile("flow_count", 0.90)
BURST_BOTNET_SHARE = 0.5

# Floating-point sums vary slightly with summation order, so values this close to a threshold count as equal to it.
_TOLERANCE = 1e-9


def _at_least(column: str, threshold: float | None) -> str:
    return f"{column} >= {double_literal(threshold)} - {_TOLERANCE}D"


def _at_most(column: str, threshold: float | None) -> str:
    return f"{column} <= {double_literal(threshold)} + {_TOLERANCE}D"


@dataclass(frozen=True)
class MetricRule:
    """Rule that flags slow windows (high latency and low throughput) and lossy windows (high packet loss).

    Thresholds are inclusive quantiles, so if loss is nearly always 0, every window is flagged as lossy unless
    ``strict_loss`` requires it to exceed the threshold. Missing features, listed in ``absent``, are treated as 0.
    """

    latency: float | None
    throughput: float | None
    loss: float | None
    absent: frozenset[str] = frozenset()
    strict_loss: bool = False

    @classmethod
    def fit(cls, windows: DataFrame, strict_loss: bool = False) -> "MetricRule":
        missing = frozenset(METRIC_RULE_FEATURES) - set(windows.columns)
        filled = windows.selectExpr("*", *[f"0D AS {name}" for name in missing])
        return cls(
            **table_quantiles(filled, METRIC_THRESHOLDS),
            absent=missing,
            strict_loss=strict_loss,
        )

    def _reading(self, metric: str) -> str:
        return (
            "0D"
            if (column := METRIC_THRESHOLDS[metric].column) in self.absent
            else column
        )

    def is_slow(self) -> Column:
        high_latency = _at_least(self._reading("latency"), self.latency)
        return F.expr(
            f"{high_latency} AND {_at_most(self._reading('throughput'), self.throughput)}"
        )

    def is_lossy(self) -> Column:
        if self.strict_loss:
            return ~F.expr(_at_most(self._reading("loss"), self.loss))
        return F.expr(_at_least(self._reading("loss"), self.loss))

    def fires(self) -> Column:
        return self.is_slow() | self.is_lossy()


@dataclass(frozen=True)
class BurstRule:
    """Rule that flags windows in the top decile by flow count where at least half of the flows are botnet flows."""

    flow_count: float | None

    @classmethod
    def fit(cls, windows: DataFrame) -> "BurstRule":
        return cls(**table_quantiles(windows, {"flow_count": BURST_THRESHOLD}))

    def is_busy(self) -> Column:
        return F.expr(_at_least("flow_count", self.flow_count))

    def fires(self) -> Column:
        return self.is_busy() & (F.col("flow_botnet_frac") >= BURST_BOTNET_SHARE)


@dataclass(frozen=True)
class LabelRules:
    """The thresholds used to label a dataset. Without a ``metric`` rule, labels come from tickets and logs."""

    metric: MetricRule | None = None
    burst: BurstRule | None = None

    def to_json(self) -> dict:
        metric = self.metric and asdict(self.metric) | {
            "absent": sorted(self.metric.absent)
        }
        return {"metric": metric, "burst": self.burst and asdict(self.burst)}

    @classmethod
    def from_json(cls, data: dict) -> "LabelRules":
        metric, burst = data["metric"], data["burst"]
        metric = metric and MetricRule(
            **metric | {"absent": frozenset(metric["absent"])}
        )
        return cls(metric, burst and BurstRule(**burst))


def get_outage_ranges(outages: DataFrame, grid: WindowGrid) -> DataFrame:
    """Return the range of windows that each outage overlaps. Sharing only a boundary does not count as overlap."""
    return grid.overlapping(outages, "start_ts", "end_ts")


def get_critical_ranges(events: DataFrame, grid: WindowGrid) -> DataFrame:
    """Return the range of windows containing each critical log event."""
    return grid.holding(critical_events(events))


def _build_label_spine(
    samples: DataFrame,
    ranges: DataFrame,
    name: str,
    grid: WindowGrid,
    columns: FeedColumns,
) -> DataFrame:
    blocks = covered(spine_blocks(columns.standard(samples), grid), marked=ranges)
    return columns.restored(
        grid.dated(explode_mask(spread(blocks)), f"{flag('marked')} AS {name}")
    )


def build_outage_labels(
    samples: DataFrame,
    outages: DataFrame,
    grid: WindowGrid = DEFAULT_GRID,
    columns: FeedColumns = FeedColumns(),
) -> DataFrame:
    """Label all windows of each sampled node, including empty windows, with ``in_outage`` (0 or 1)."""
    return _build_label_spine(
        samples,
        get_outage_ranges(columns.standard(outages), grid),
        "in_outage",
        grid,
        columns,
    )


def build_syslog_labels(
    samples: DataFrame,
    events: DataFrame,
    grid: WindowGrid = DEFAULT_GRID,
    columns: FeedColumns = FeedColumns(),
) -> DataFrame:
    """Label all windows of each sampled node, including empty windows, with ``has_critical`` (0 or 1)."""
    return _build_label_spine(
        samples,
        get_critical_ranges(columns.standard(events), grid),
        "has_critical",
        grid,
        columns,
    )
