"""Compute throughput from cumulative byte counters as device rows arrive in file order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultcast.functions.numbers import EXACT_DECIMAL
from faultcast.functions.sql import aggregate
from faultcast.operators.ordering import with_previous
from faultcast.session import run_in_parallel
from faultcast.sources.devices import MEGABITS_PER_BYTE, byte_counters, counter_rise
from faultcast.storage import materialize
from faultcast.streaming.job import IncrementalJob
from faultcast.streaming.tables import BatchLog

_RESULTS_SCHEMA = (
    "row_no bigint, node_id string, throughput_mbps double, counter_fell boolean"
)
_READINGS_SCHEMA = f"node_id string, row_no bigint, counter {EXACT_DECIMAL}"


class CounterThroughput(IncrementalJob):
    """Compute each poll's throughput since the node's previous poll, and flag counter decreases.

    Each node's latest reading is stored in a table and prepended to the next batch. A stateful function keyed by
    node would be simpler, but with skewed data it would send all of a hot node's rows through a single task.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._results = BatchLog(spark, f"{folder}/table", _RESULTS_SCHEMA)
        self._last = BatchLog(spark, f"{folder}/last_readings", _READINGS_SCHEMA)

    def prepare(self, export_df: DataFrame) -> DataFrame:
        readings_df = byte_counters(export_df)
        return readings_df.withColumns(
            {"counter": F.col("counter").cast(EXACT_DECIMAL), "is_new": F.lit(True)}
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        readings_df = materialize(
            self._last.latest(before=batch_id).unionByName(
                batch_df, allowMissingColumns=True
            )
        )
        lagged_df = with_previous(readings_df, ["node_id"], ["row_no"], ["counter"])
        results_df = lagged_df.filter("is_new").select(
            "row_no",
            "node_id",
            (counter_rise() * MEGABITS_PER_BYTE).alias("throughput_mbps"),
            F.expr("(counter < previous.counter) IS TRUE AS counter_fell"),
        )
        latest_df = aggregate(
            readings_df,
            ["node_id"],
            {"row_no": "max(row_no)", "counter": "max_by(counter, row_no)"},
        )
        writes = [
            lambda: self._results.write(results_df, batch_id),
            lambda: self._last.write(latest_df, batch_id),
        ]
        run_in_parallel(self.spark, writes)

    def table(self) -> DataFrame:
        return self._results.read().drop("batch")
