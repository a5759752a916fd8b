"""Incremental window labelling from fault evidence, which may arrive before the samples or long after them."""

from bisect import bisect_left, bisect_right
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultcast import storage
from faultcast.features.labels import get_critical_ranges, get_outage_ranges
from faultcast.operators.blocks import (
    BLOCK_KEY,
    TASK,
    ranges_to_blocks,
    block_of,
    block_of_window_start,
    covered,
    explode_mask,
    flag,
    prune_blocks,
    sampled_blocks,
    spread,
)
from faultcast.operators.grid import DEFAULT_GRID, WindowGrid
from faultcast.schema import LABEL, WINDOW_KEY
from faultcast.session import run_in_parallel
from faultcast.sources.syslog import parse_syslog
from faultcast.sources.telemetry import samples_of, validate_columns
from faultcast.sources.tickets import outages_of
from faultcast.streaming.job import DeliveryJob, IncrementalJob, delivery_start
from faultcast.streaming.tables import Cell, PartitionedLog

_LABELS_SCHEMA = f"node_id string, window_start timestamp, in_outage int, has_critical int, {LABEL} int"
_CORRECTED_LABELS_SCHEMA = (
    f"node_id string, window_start timestamp, {LABEL} int, relabelled_at timestamp"
)
_BLOCKS_SCHEMA = "block bigint, node_id string, windows bigint"
_RANGES_SCHEMA = (
    "kind string, node_id string, first_window bigint, last_window bigint, shelf bigint"
)

# Each range is assigned to bins of 16 ** scale blocks, at the first scale where it overlaps at most two bins.
# Eight scales cover the full date range. The `shelf` column is the bin ID, encoding the bin index and its scale.
_SCALE_BITS, _N_SCALES = 4, 8
_FIRST_BLOCK = block_of("first_window")
_LAST_BLOCK = block_of("last_window")


def _assign_range_bins(ranges_df: DataFrame) -> DataFrame:
    scale_expr = (
        f"int(ceil(log2(greatest({_LAST_BLOCK} - {_FIRST_BLOCK}, 1)) / {_SCALE_BITS}))"
    )
    first_bin, last_bin = (
        f"shiftright({block}, scale * {_SCALE_BITS})"
        for block in (_FIRST_BLOCK, _LAST_BLOCK)
    )
    binned_df = ranges_df.withColumn("scale", F.expr(scale_expr)).withColumn(
        "shelf", F.expr(f"explode(sequence({first_bin}, {last_bin}))")
    )
    return binned_df.withColumn("shelf", F.expr(f"shelf * {_N_SCALES} + scale")).drop(
        "scale"
    )


def _get_covering_range_bins(cells: list[Cell]) -> set[Cell]:
    """Return the (bin, bucket) cells that may contain ranges overlapping the given (block, bucket) cells."""
    scales = range(_N_SCALES)
    return {
        ((block >> scale * _SCALE_BITS) * _N_SCALES + scale, bucket)
        for block, bucket in cells
        for scale in scales
    }


def _materialize_with_affected_cells(
    ranges_df: DataFrame, block_log: PartitionedLog
) -> tuple[DataFrame, set[Cell]]:
    """Materialize the non-empty ranges and return them with the cells of ``block_log`` that they overlap."""
    spans_expr = (
        f"collect_set(struct({_FIRST_BLOCK}, {_LAST_BLOCK}, {block_log.bucket}))"
    )
    materialized_df, (block_spans,) = storage.store_with_metrics(
        ranges_df.filter("first_window <= last_window"), spans_expr
    )
    periods = block_log.periods()
    return materialized_df, {
        (period, bucket)
        for first_block, last_block, bucket in block_spans
        for period in periods[
            bisect_left(periods, first_block) : bisect_right(periods, last_block)
        ]
    }


class StreamingLabeler(IncrementalJob):
    """Labels every window that contains a sample, using three independent streams.

    A stream-stream join would need a bound on lateness. Instead, the job persists the sampled windows as
    bitmasks, along with the window ranges that have fault evidence. Each batch relabels only the sampled
    windows that its rows cover, and reads only the affected hours and node buckets.
    """

    def __init__(
        self, spark: SparkSession, folder: str, grid: WindowGrid = DEFAULT_GRID
    ):
        super().__init__(spark, folder)
        self.grid = grid
        self._sampled = self._log("sampled", _BLOCKS_SCHEMA, "block")
        self._evidence = self._log("evidence", _RANGES_SCHEMA, "shelf")
        self._table = self._keyed_table(
            _LABELS_SCHEMA, block_of_window_start(grid), WINDOW_KEY
        )

    def prepare(
        self, telemetry: DataFrame, syslog_lines: DataFrame, tickets: DataFrame
    ) -> DataFrame:
        ranges_by_kind = {
            "sample": self.grid.holding(samples_of(validate_columns(telemetry))),
            "has_critical": get_critical_ranges(parse_syslog(syslog_lines), self.grid),
            "in_outage": get_outage_ranges(outages_of(tickets), self.grid),
        }
        range_dfs = [
            df.selectExpr(f"'{kind}' AS kind", "node_id", "first_window", "last_window")
            for kind, df in ranges_by_kind.items()
        ]
        return reduce(DataFrame.union, range_dfs)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_ranges_df, cells = _materialize_with_affected_cells(batch_df, self._sampled)
        new_blocks_df = ranges_to_blocks(new_ranges_df.filter("kind = 'sample'"))
        new_evidence_df = new_ranges_df.filter("kind != 'sample'").distinct()

        def relabel() -> None:
            blocks_df = prune_blocks(
                self._sampled.read(cells, before=batch_id), new_ranges_df
            ).unionByName(new_blocks_df)
            affected_df = (
                covered(blocks_df, changed=new_ranges_df)
                .filter("changed != 0")
                .selectExpr(*BLOCK_KEY, "changed AS windows")
            )
            changed_df, (changed_cells,) = storage.store_with_metrics(
                affected_df, self._sampled.cells_aggregate
            )
            prior_evidence_df = self._evidence.read(
                _get_covering_range_bins(changed_cells), before=batch_id
            ).drop("shelf")
            evidence_df = prior_evidence_df.unionByName(new_evidence_df)
            evidence_by_kind = {
                kind: evidence_df.filter(F.col("kind") == kind)
                for kind in ("in_outage", "has_critical")
            }
            flag_exprs = [
                *(f"{flag(kind)} AS {kind}" for kind in evidence_by_kind),
                f"{flag(' | '.join(evidence_by_kind))} AS {LABEL}",
            ]
            repartition = self._table.dealer(changed_df, "bit_count(windows)")
            self._table.write(
                self.grid.dated(
                    explode_mask(repartition(covered(changed_df, **evidence_by_kind))),
                    *flag_exprs,
                    TASK,
                ),
                batch_id,
            )

        run_in_parallel(
            self.spark,
            [
                relabel,
                lambda: self._sampled.write(new_blocks_df, batch_id),
                lambda: self._evidence.write(
                    _assign_range_bins(new_evidence_df), batch_id
                ),
            ],
        )

    def table(self) -> DataFrame:
        return self._table.read()


class TicketCorrections(DeliveryJob):
    """Maintains a label table that is initialized from syslog alone and corrected as outage tickets arrive.

    Tickets only ever change a label from 0 to 1. ``relabelled_at`` identifies the delivery that first changed it.
    """

    _BEFORE_ANY_DELIVERY = -(10**9)

    def __init__(
        self, spark: SparkSession, folder: str, grid: WindowGrid = DEFAULT_GRID
    ):
        super().__init__(spark, folder)
        self.grid = grid
        self._initialized = f"{folder}/initialized"
        self._quiet = self._log("quiet_windows", _BLOCKS_SCHEMA, "block")
        self._table = self._keyed_table(
            _CORRECTED_LABELS_SCHEMA, block_of_window_start(grid), WINDOW_KEY
        )

    def initialize(self, samples_df: DataFrame, events_df: DataFrame) -> None:
        """Label each node's sampled windows from its critical events. Do nothing if already initialized."""
        if storage.exists(self.spark, self._initialized):
            return
        flagged_df = covered(
            sampled_blocks(samples_df, self.grid),
            critical=get_critical_ranges(events_df, self.grid),
        )
        blocks_df = storage.materialize(spread(flagged_df))
        windows_df = explode_mask(
            self._table.dealer(blocks_df, "bit_count(windows)")(blocks_df)
        )
        labels_df = self.grid.dated(
            windows_df,
            f"{flag('critical')} AS {LABEL}",
            "timestamp(NULL) AS relabelled_at",
            TASK,
        )
        non_critical_df = blocks_df.selectExpr(
            *BLOCK_KEY, "windows & ~critical AS windows"
        )
        run_in_parallel(
            self.spark,
            [
                lambda: self._table.write(labels_df, self._BEFORE_ANY_DELIVERY),
                lambda: self._quiet.write(non_critical_df, self._BEFORE_ANY_DELIVERY),
            ],
        )
        storage.write_bytes(self.spark, self._initialized)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not storage.exists(self.spark, self._initialized):
            raise RuntimeError("initialize the label table before applying tickets")
        ranges_df, cells = _materialize_with_affected_cells(
            get_outage_ranges(outages_of(batch_df), self.grid), self._quiet
        )
        blocks_df = covered(
            prune_blocks(self._quiet.read(cells, before=batch_id), ranges_df),
            reported=ranges_df,
        )
        outage_labels_df = self.grid.dated(
            explode_mask(blocks_df, "reported"), f"1 AS {LABEL}"
        )
        relabelled_df = self._table.read(
            cells,
            before=batch_id,
            narrow=lambda df: df.filter("relabelled_at IS NOT NULL"),
        )
        updates_df = outage_labels_df.join(relabelled_df, list(WINDOW_KEY), "anti")
        self._table.write(
            updates_df.withColumn("relabelled_at", delivery_start(f"{batch_id}L")),
            batch_id,
        )

    def table(self) -> DataFrame:
        return self._table.read()
