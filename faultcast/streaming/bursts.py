"""Detect bursts of botnet traffic per source address in a stream of flow records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultcast.features.flows import traffic_by_address
from faultcast.features.labels import BurstRule
from faultcast.functions.sql import aggregate
from faultcast.operators.blocks import (
    block_of_window_start,
    explode_blocks,
    explode_block_windows,
    flag,
    range_mask,
)
from faultcast.operators.grid import DEFAULT_GRID, WindowGrid
from faultcast.operators.joins import Lookup
from faultcast.sources.flows import parse_flows
from faultcast.storage import materialize
from faultcast.streaming.job import IncrementalJob

_KEY = ["src_addr", "window_start"]
_BLOCK_KEY = ["block", "src_addr"]
_BURSTS_SCHEMA = "src_addr string, window_start timestamp, flow_count bigint, flow_botnet_frac double, flow_bytes_sum double"
_TRAFFIC_SCHEMA = "block bigint, src_addr string, first_window bigint, last_window bigint, n bigint, n_botnet bigint, bytes double"
_AGGREGATIONS = {
    "flow_count": "sum(n)",
    "flow_botnet_frac": "sum(n_botnet) / sum(n)",
    "flow_bytes_sum": "sum(bytes)",
}


class BotnetBurstDetector(IncrementalJob):
    """Detect windows in which an address has a botnet burst. Later benign flows can retract a burst.

    Per-minute totals for each address are stored in a partitioned table, from which a batch re-aggregates only the
    affected windows. Flows can therefore arrive arbitrarily late, and historical data only costs storage.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: BurstRule,
        grid: WindowGrid = DEFAULT_GRID,
    ):
        super().__init__(spark, folder)
        self.rule = rule
        self.grid = grid
        self._traffic = self._log("traffic", _TRAFFIC_SCHEMA, "block", "src_addr")
        self._table = self._keyed_table(
            _BURSTS_SCHEMA, block_of_window_start(grid), _KEY
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_traffic_df = materialize(
            explode_blocks(traffic_by_address(parse_flows(batch_df), self.grid)).drop(
                "packets", "seconds"
            )
        )
        partitions = self._traffic.write(new_traffic_df, batch_id)
        lookup_aggs = {"windows": f"bit_or({range_mask()})", "n_rows": "count(*)"}
        affected_windows = Lookup.of(
            aggregate(new_traffic_df, _BLOCK_KEY, lookup_aggs), _BLOCK_KEY
        )
        traffic_df = explode_block_windows(
            affected_windows.matched(self._traffic.read(partitions, batch_id + 1))
        ).filter(f"{flag('windows')} = 1")
        windows_df = aggregate(
            traffic_df.withColumn("window_start", self.grid.start()),
            _KEY,
            _AGGREGATIONS,
        )
        # Counts only increase, so a window with too few flows or no botnet flows has never been a burst.
        candidates_df = windows_df.filter(
            self.rule.is_busy() & (F.col("flow_botnet_frac") > 0)
        )
        self._table.write(
            candidates_df.withColumn("withdrawn", ~self.rule.fires()), batch_id
        )

    def table(self) -> DataFrame:
        return self._table.read()
