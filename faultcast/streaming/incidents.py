"""Sessionization of critical syslog events into per-node incidents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultcast.functions.sql import aggregate, floor_div
from faultcast.functions.times import DAY, MINUTE, period_index
from faultcast.operators.joins import Lookup
from faultcast.sources.syslog import critical_events, parse_syslog
from faultcast.storage import materialize, store_with_metrics
from faultcast.streaming.job import IncrementalJob

_INCIDENT_KEY = ["node_id", "first_ts"]
_DAY_EXPR = floor_div("unix_micros(first_ts)", DAY)
_SCHEMA = "node_id string, first_ts timestamp, last_ts timestamp, n_events bigint, event_types array<string>"


class SyslogIncidents(IncrementalJob):
    """Groups a node's critical events into one incident while they are at most ``gap_minutes`` apart.

    Streaming session windows need a watermark to finalize and drop data that arrives after it. This job instead
    sessionizes each batch together with nearby stored incidents, so a late event can still extend an
    incident or merge two. Incidents are partitioned by day so that a batch reads only the days it affects.
    Incidents that span midnight are merged on read.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_minutes: int = 5):
        super().__init__(spark, folder)
        self.gap_minutes = gap_minutes
        self._table = self._keyed_table(_SCHEMA, _DAY_EXPR, _INCIDENT_KEY)

    def prepare(self, syslog_lines: DataFrame) -> DataFrame:
        return critical_events(parse_syslog(syslog_lines)).select(
            "node_id", "ts", "event_type"
        )

    def _spells(self, events_df: DataFrame) -> DataFrame:
        """Pre-aggregate events per node and gap-length slot to shrink log storms. A slot never spans two incidents."""
        slotted_df = events_df.withColumn(
            "slot",
            F.array(
                period_index("ts", DAY), period_index("ts", self.gap_minutes * MINUTE)
            ),
        )
        agg_exprs = {
            "first_ts": "min(ts)",
            "last_ts": "max(ts)",
            "n_events": "count(*)",
            "event_types": "collect_set(event_type)",
        }
        return aggregate(slotted_df, ["node_id", "slot"], agg_exprs).drop("slot")

    def _sessionized(self, intervals_df: DataFrame, *group_cols: str) -> DataFrame:
        duration_seconds = "(unix_micros(last_ts) - unix_micros(first_ts)) * 0.000001"
        gap_duration = F.expr(
            f"make_interval(0, 0, 0, 0, 0, {self.gap_minutes}, {duration_seconds})"
        )
        sessions_df = intervals_df.groupBy(
            "node_id", *group_cols, F.session_window("first_ts", gap_duration)
        ).agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("n_events").alias("n_events"),
            F.expr(
                "array_sort(array_distinct(flatten(collect_set(array_sort(event_types))))) AS event_types"
            ),
        )
        return sessions_df.drop("session_window", *group_cols)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        intervals_df, (cells,) = store_with_metrics(
            self._spells(batch_df), self._table.cells_aggregate
        )
        node_lookup = Lookup.of(
            aggregate(intervals_df, ["node_id"], {"n_rows": "count(*)"}), ["node_id"]
        )
        existing_df = materialize(
            self._table.read(cells, before=batch_id, narrow=node_lookup.matched).drop(
                "n_rows"
            )
        )
        incidents_df = materialize(
            self._sessionized(
                existing_df.unionByName(intervals_df).withColumn(
                    "day", F.expr(_DAY_EXPR)
                ),
                "day",
            )
        )
        tombstones_df = existing_df.join(
            incidents_df, _INCIDENT_KEY, "anti"
        ).withColumn("withdrawn", F.lit(True))
        self._table.write(
            incidents_df.unionByName(tombstones_df, allowMissingColumns=True), batch_id
        )

    def table(self) -> DataFrame:
        return self._sessionized(self._table.read())
