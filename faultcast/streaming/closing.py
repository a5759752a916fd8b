"""Append-only window aggregates, emitted once for consumers that cannot handle updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultcast import storage
from faultcast.functions.sql import aggregate
from faultcast.functions.times import MINUTE
from faultcast.operators.blocks import explode_blocks, explode_block_windows, spread
from faultcast.operators.grid import DEFAULT_GRID, WindowGrid, explode_windows
from faultcast.schema import METRICS, double_fields_ddl
from faultcast.session import run_in_parallel
from faultcast.sources.telemetry import samples_of, validate_columns
from faultcast.streaming.job import IncrementalJob
from faultcast.streaming.tables import BatchLog

AVERAGED_METRICS = ("latency_ms", "throughput_mbps", "packet_loss_pct")

_WINDOW_KEY = ["node_id", "window_no"]
_SAMPLE_CONTRIBUTIONS = {
    "n_timely": "1L",
    **{f"{metric}_n": f"bigint({metric} IS NOT NULL)" for metric in AVERAGED_METRICS},
    **{f"{metric}_sum": metric for metric in AVERAGED_METRICS},
}
_TOTALS_SCHEMA = ", ".join(
    f"{name} {'double' if name.endswith('_sum') else 'bigint'}"
    for name in _SAMPLE_CONTRIBUTIONS
)
_WINDOWS_SCHEMA = f"node_id string, window_no bigint, {_TOTALS_SCHEMA}, closed boolean"
_LATE_SAMPLES_SCHEMA = f"node_id string, ts timestamp, {double_fields_ddl(METRICS)}, landed_at timestamp, first_window bigint, last_window bigint"


class ClosedWindows(IncrementalJob):
    """Close each window ``allowance_minutes`` after it ends, and write late samples to a separate log.

    Windows close on ingestion time (``landed_at``), not Spark's event-time watermark. The watermark advances only
    between batches and follows the nodes' own clocks, so results would depend on batch boundaries and on any node
    whose clock runs ahead. Only open windows are kept as state between batches. If the input is not in ingestion
    order, a sample whose window is already closed counts as late.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        allowance_minutes: int = 10,
        grid: WindowGrid = DEFAULT_GRID,
    ):
        super().__init__(spark, folder)
        self.allowance_minutes = allowance_minutes
        self.grid = grid
        # Batches write the even steps of this log; odd steps are reserved for close_all.
        self._steps = BatchLog(spark, f"{folder}/windows", _WINDOWS_SCHEMA)
        self._late = BatchLog(spark, f"{folder}/late_samples", _LATE_SAMPLES_SCHEMA)

    def _first_open(self, before: int) -> int | None:
        """Return the first window left open by the previous step, if any."""
        previous_step = self._steps.last_id(before)
        return (
            None
            if previous_step is None
            else storage.read_json(
                self.spark, f"{self.folder}/first_open/{previous_step}.json"
            )
        )

    def _record(self, windows_df: DataFrame, first_open: int | None, step: int) -> None:
        storage.write_json(
            self.spark, f"{self.folder}/first_open/{step}.json", first_open
        )
        self._steps.write(
            windows_df.withColumn("closed", F.col("window_no") < first_open),
            step,
            ["closed"],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        step = 2 * batch_id
        prev_first_open = self._first_open(before=step)
        late_cutoff = f"timestamp_micros(unix_micros(landed_at) - {self.allowance_minutes * MINUTE + 1})"
        open_from = F.greatest(
            F.expr(self.grid.ending_after(late_cutoff)), F.lit(prev_first_open)
        )
        samples_df = self.grid.holding(
            samples_of(validate_columns(batch_df)).selectExpr(
                "node_id", "ts", *METRICS, "landed_at"
            )
        )
        samples_df, (new_first_open,) = storage.store_with_metrics(
            samples_df.withColumn("open_from", open_from), "max(open_from)"
        )

        def write_late_samples() -> None:
            late_df = samples_df.withColumn(
                "last_window", F.expr("least(last_window, open_from - 1)")
            ).drop("open_from")
            self._late.write(late_df.filter("first_window <= last_window"), batch_id)

        def update_windows() -> None:
            on_time_df = samples_df.withColumn(
                "first_window", F.greatest("first_window", "open_from")
            )
            aggregations = {
                name: f"sum({expr})" for name, expr in _SAMPLE_CONTRIBUTIONS.items()
            }
            range_totals_df = aggregate(
                on_time_df, ["node_id", "first_window", "last_window"], aggregations
            )
            state_df = (
                self._steps.latest(before=step)
                .filter("NOT closed")
                .select(*_WINDOW_KEY, "window_no", *_SAMPLE_CONTRIBUTIONS)
            )
            partials_df = explode_block_windows(
                spread(explode_blocks(range_totals_df.union(state_df)))
            )
            windows_df = aggregate(
                partials_df,
                ["block", *_WINDOW_KEY],
                {name: f"sum({name})" for name in _SAMPLE_CONTRIBUTIONS},
            ).drop("block")
            self._record(
                windows_df,
                prev_first_open if new_first_open is None else new_first_open,
                step,
            )

        run_in_parallel(self.spark, [write_late_samples, update_windows])

    def close_all(self) -> None:
        """Close and emit all remaining open windows. Call this after the input ends and the stream is stopped."""
        steps = self._steps.batch_ids()
        if steps and steps[-1] % 2 == 0:
            open_windows_df = (
                self._steps.read(steps[-1:]).filter("NOT closed").drop("batch")
            )
            (last_window,) = open_windows_df.agg(F.max("window_no")).first()
            if last_window is not None:
                self._record(open_windows_df, last_window + 1, steps[-1] + 1)

    def late_samples(self) -> DataFrame:
        """Return the late-arriving samples, each with the range of windows it missed."""
        return self._late.read().drop("batch")

    def table(self) -> DataFrame:
        """Return the closed windows with the means of their on-time samples and the count of late samples."""
        late_df = explode_windows(self.late_samples()).selectExpr(
            *_WINDOW_KEY, "true AS is_late"
        )
        combined_df = (
            self._steps.read()
            .filter("closed")
            .unionByName(late_df, allowMissingColumns=True)
        )
        aggregations = {
            "n_timely": "coalesce(sum(n_timely), 0)",
            "n_late": "count(is_late)",
        }
        aggregations |= {
            f"{metric}_mean": f"try_divide(sum({metric}_sum), sum({metric}_n))"
            for metric in AVERAGED_METRICS
        }
        return self.grid.dated(
            aggregate(combined_df, _WINDOW_KEY, aggregations), *aggregations
        )
