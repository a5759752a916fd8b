"""Running aggregates, row numbers, lag values and ranks over groups of any size.

A Spark window function processes each group in a single task, which does not scale to a whole table or a hot
key. This module splits the rows into *slabs*: range partitions of roughly equal size, sorted by (keys, order
columns). The window function runs within each slab. Only the first group in a slab can continue from an earlier
one, so the state to carry over is one row per slab.

Both steps use as many levels as the slab count requires. Ranges are split recursively so that each task sorts
only a bounded sample, and slab totals are combined with a tree-based prefix scan so that each task processes
only a few of them.

Cut points are sampled, but they only affect load balancing: results are exact for any cut points. They are
fixed in the query plan, so a retried task sees the same slabs. The input is scanned several times, so pass a
stored table or a materialized DataFrame.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from faultcast.functions.sql import aggregate, with_column_evaluated_once
from faultcast.operators.joins import Lookup, salted_join
from faultcast.session import shuffle_partitions, task_rows
from faultcast.storage import materialize

_SLABS_PER_PARTITION = 16
_SAMPLES_PER_SLAB = 30
# Maximum number of subranges per split, and number of children per node of the prefix scan tree.
_CUT_FAN, _CARRY_FAN = 4096, 64


class _RunningAggregate(NamedTuple):
    """A per-slab partial aggregate (``of_rows``) and a function to ``merge`` the partials of consecutive slabs."""

    of_rows: Column
    merge: Callable[[str], Column]


def with_bucket(
    rows: DataFrame, value: str, cuts: str, n_cuts: int, name: str
) -> DataFrame:
    """Add a bucket index: the number of entries in the sorted array ``cuts`` that are at most ``value``.

    The binary search is unrolled into one projection per step, which keeps it in generated code.
    """
    rows = rows.withColumn(name, F.lit(0))
    for power in reversed(range(n_cuts.bit_length())):
        step = 1 << power
        should_advance = f"get({cuts}, {name} + {step - 1}) <= {value}"
        rows = rows.withColumn(
            name, F.expr(f"{name} + if({should_advance}, {step}, 0)")
        )
    return with_column_evaluated_once(rows, name, F.col(name))


def _with_cut_points(samples: DataFrame, n_parts: int) -> DataFrame:
    """Replace each sorted sample array ``_drawn`` with ``_cuts``, its deduplicated, evenly spaced quantiles."""
    cuts_expr = f"transform(sequence(1L, {n_parts - 1}L), i -> get(_drawn, int(i * size(_drawn) div {n_parts})))"
    with_cuts = samples.selectExpr("* EXCEPT (_drawn)", f"{cuts_expr} AS _cuts")
    return with_cuts.withColumn(
        "_cuts", F.expr("filter(_cuts, (cut, i) -> NOT cut <=> get(_cuts, i - 1))")
    )


def _assign_subranges(rows: DataFrame, n_parts: int) -> DataFrame:
    """Assign each row to a subrange of its ``_range``, using ``_cuts`` as the boundaries."""
    subrange_exprs = {
        "_range": f"_range * {n_parts} + _passed",
        "_below": "coalesce(get(_cuts, _passed - 1), _below)",
        "_above": "coalesce(get(_cuts, _passed), _above)",
    }
    bucketed = with_bucket(rows, "_position", "_cuts", n_parts - 1, "_passed")
    return bucketed.withColumns(
        {name: F.expr(value) for name, value in subrange_exprs.items()}
    ).drop("_cuts", "_passed")


def _assign_initial_ranges(rows: DataFrame, n_rows: int, n_parts: int) -> DataFrame:
    """Assign rows to ranges by ``_position``, using sampled cut points embedded in the query plan as a literal."""
    sample = rows.select("_position").sample(
        min(1.0, n_parts * _SAMPLES_PER_SLAB / n_rows), seed=1
    )
    sorted_sample = sample.selectExpr("sort_array(collect_list(_position)) AS _drawn")
    (cuts_json,) = (
        _with_cut_points(sorted_sample, n_parts).selectExpr("to_json(_cuts)").first()
    )
    key_type = rows.schema["_position"].dataType
    cuts = F.sort_array(F.from_json(F.lit(cuts_json), ArrayType(key_type)))
    unbounded = F.lit(None).cast(key_type)
    root_range = {
        "_cuts": cuts,
        "_range": F.lit(0).cast("long"),
        "_below": unbounded,
        "_above": unbounded,
    }
    return _assign_subranges(rows.withColumns(root_range), n_parts)


def _refine_ranges(
    rows: DataFrame, n_rows: int, n_ranges: int, n_parts: int
) -> DataFrame:
    """Split each range further, using cut points that are materialized and attached with a shuffle join."""
    fraction = min(1.0, n_ranges * n_parts * _SAMPLES_PER_SLAB / n_rows)
    interior_keys = (
        "sort_array(collect_list(if(_below <=> _position, NULL, _position)))"
    )
    sample_aggs = {"_drawn": interior_keys, "n_rows": f"ceil(count(*) / {fraction}D)"}
    cuts = _with_cut_points(
        aggregate(rows.sample(fraction, seed=n_ranges), ["_range"], sample_aggs),
        n_parts,
    )
    return _assign_subranges(
        salted_join(rows, Lookup.of(cuts, ["_range"]), "*", "left", ["_cuts"]), n_parts
    )


def _with_carry(
    totals: DataFrame,
    keys: Sequence[str],
    merge_aggs: Mapping[str, Column],
    n_slabs: int,
) -> DataFrame:
    """Add ``_carry``, the merged totals of the group's preceding slabs, to the totals of each group and slab.

    This is an exclusive prefix scan. Slabs are aggregated into parents, whose carries are computed recursively.
    Each parent's carry is then inserted as a row before its children to represent everything that precedes them.
    """
    children = totals.withColumn("_parent", F.expr(f"_slab div {_CARRY_FAN}"))
    if n_slabs > _CARRY_FAN:
        children = materialize(children)
        parents = children.groupBy(*keys, "_parent").agg(
            *[agg.alias(name) for name, agg in merge_aggs.items()]
        )
        n_parents = math.ceil(n_slabs / _CARRY_FAN)
        parent_carries = _with_carry(
            parents.withColumnRenamed("_parent", "_slab"), keys, merge_aggs, n_parents
        )
        prefix_rows = parent_carries.selectExpr(
            *keys, "_slab AS _parent", "-1L AS _slab", "_carry.*"
        )
        children = children.unionByName(prefix_rows, allowMissingColumns=True)
    window_spec = (
        Window.partitionBy(*keys, "_parent")
        .orderBy("_slab")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = F.struct(
        *[agg.over(window_spec).alias(name) for name, agg in merge_aggs.items()]
    )
    return children.withColumn("_carry", carry).filter("_slab >= 0")


@dataclass(frozen=True)
class _Slabs:
    """Rows with a ``_slab`` ID. In each range, rows equal to the lower bound get an odd ID and the rest an even ID."""

    rows: DataFrame
    keys: Sequence[str]
    n_ranges: int

    @classmethod
    def cut(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        n_rows: int | None = None,
        slab_rows: int | None = None,
    ) -> "_Slabs":
        spark = rows.sparkSession
        n_rows = rows.count() if n_rows is None else n_rows
        slab_rows = min(slab_rows or math.inf, task_rows(spark))
        target_ranges = min(
            math.ceil(n_rows / slab_rows),
            shuffle_partitions(spark) * _SLABS_PER_PARTITION,
        )
        if target_ranges < 2:
            return cls(with_column_evaluated_once(rows, "_slab", F.lit(0)), keys, 1)

        # Cast the fields to nullable to match the cut points' schema, which avoids a copy per comparison.
        sort_key = F.struct(*keys, *order).cast(
            rows.selectExpr(*keys, *order).schema.toNullable()
        )
        n_ranges = min(target_ranges, _CUT_FAN)
        bucketed = _assign_initial_ranges(
            rows.withColumn("_position", sort_key), n_rows, n_ranges
        )
        while n_ranges < target_ranges:
            n_parts = min(math.ceil(target_ranges / n_ranges), _CUT_FAN)
            bucketed = _refine_ranges(bucketed, n_rows, n_ranges, n_parts)
            n_ranges = n_ranges * n_parts

        def matches_group(bound_col: str) -> str:
            return " AND ".join(
                [
                    f"{bound_col} IS NOT NULL",
                    *(f"{bound_col}.{key} <=> {key}" for key in keys),
                ]
            )

        with_slabs = bucketed.selectExpr(
            "* EXCEPT (_position, _range, _below, _above)",
            "2 * _range - int(_below <=> _position) AS _slab",
            f"{matches_group('_below')} AS _continues",
            f"{matches_group('_below')} OR {matches_group('_above')} AS _straddles",
        )
        return cls(with_slabs, keys, n_ranges)

    def inherit(
        self,
        slab_results: DataFrame,
        totals: Mapping[str, _RunningAggregate],
        updates: Mapping[str, Column],
    ) -> DataFrame:
        """Adjust ``slab_results`` with the aggregates carried over from preceding slabs of the same group.

        ``updates`` defines the adjusted columns. Its expressions can read the ``totals`` of the preceding slabs
        from ``_carry`` and, if the group may have preceding slabs, those of the current slab from ``_own``.
        """
        if self.n_ranges == 1:
            return slab_results.drop("_slab")
        join_keys = ["_slab", "_continues"]
        boundary_groups = self.rows.filter("_straddles").groupBy(*self.keys, *join_keys)
        partials = boundary_groups.agg(
            F.count("*").alias("_n"),
            *[agg.of_rows.alias(name) for name, agg in totals.items()],
        )
        merge_aggs = {name: agg.merge(name) for name, agg in totals.items()}
        carries = _with_carry(
            partials, self.keys, merge_aggs, 2 * self.n_ranges
        ).filter("_continues")
        carries = carries.select(
            *join_keys,
            "_carry",
            F.struct(*totals).alias("_own"),
            F.col("_n").alias("n_rows"),
        )
        if self.n_ranges <= _CUT_FAN:
            joined = slab_results.join(
                F.broadcast(carries.drop("n_rows")), join_keys, "left"
            )
        else:
            joined = salted_join(
                slab_results,
                Lookup.of(carries, join_keys),
                "*",
                "left",
                ["_carry", "_own"],
            )
        return joined.withColumns(dict(updates)).drop(
            *join_keys, "_straddles", "_carry", "_own"
        )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, Column],
    minima: Mapping[str, Column] | None = None,
    n_rows: int | None = None,
    slab_rows: int | None = None,
) -> DataFrame:
    """Add running sums and minima, including the current row, grouped by ``keys`` and sorted ascending by ``order``.

    The summed values must not be null. Pass ``n_rows`` to skip counting the input, and ``slab_rows`` to use
    slabs smaller than the session's per-task row limit.
    """
    minima = minima or {}
    aggs = {name: (F.sum, value) for name, value in sums.items()}
    aggs |= {name: (F.min, value) for name, value in minima.items()}
    slabs = _Slabs.cut(rows, keys, order, n_rows, slab_rows)
    window_spec = (
        Window.partitionBy(*keys, "_slab")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return slabs.inherit(
        slabs.rows.withColumns(
            {
                name: agg_fn(value).over(window_spec)
                for name, (agg_fn, value) in aggs.items()
            }
        ),
        totals={
            name: _RunningAggregate(agg_fn(value), agg_fn)
            for name, (agg_fn, value) in aggs.items()
        },
        updates={name: F.expr(f"{name} + coalesce(_carry.{name}, 0)") for name in sums}
        | {name: F.expr(f"least({name}, _carry.{name})") for name in minima},
    )


def with_row_number(
    rows: DataFrame,
    order: Sequence[str],
    name: str,
    start: int = 1,
    n_rows: int | None = None,
) -> DataFrame:
    """Add consecutive global row numbers in ascending order, beginning at ``start``."""
    return with_running_aggregates(
        rows, [], order, {name: F.lit(1)}, n_rows=n_rows
    ).withColumn(name, F.col(name) + (start - 1))


def with_previous(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct of ``columns`` lagged by one row within each group, or null for the first row."""
    slabs = _Slabs.cut(rows, keys, order)
    values = F.struct(*columns)
    window_spec = Window.partitionBy(*keys, "_slab").orderBy(*order)
    return slabs.inherit(
        slabs.rows.withColumn("previous", F.lag(values).over(window_spec)),
        totals={
            "_last": _RunningAggregate(
                F.max_by(values, F.struct(*order)), lambda name: F.max_by(name, "_slab")
            )
        },
        updates={"previous": F.coalesce("previous", "_carry._last")},
    )


def with_average_rank(
    rows: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add the 1-based rank of ``value`` within each group, assigning ties their average rank.

    A value frequent enough to overload a task is sampled as a cut point. Its rows only need to be counted,
    not sorted, so they are salted across partitions using a hash of the row.
    """
    slabs = _Slabs.cut(rows, keys, [value])
    is_cut_point = F.col("_slab") % 2 == 1
    n_salts = shuffle_partitions(rows.sparkSession) * _SLABS_PER_PARTITION
    salted = slabs.rows.withColumn(
        "_salt", F.when(is_cut_point, F.xxhash64(*rows.columns) % n_salts)
    )
    window_spec = Window.partitionBy(*keys, "_slab", "_salt").orderBy(value)
    local_rank = F.when(is_cut_point, (F.col("_own._size") + 1) / 2).otherwise(
        F.col(name)
    )
    return slabs.inherit(
        salted.withColumn(
            name, (F.rank().over(window_spec) + F.count("*").over(window_spec)) / 2
        ).drop("_salt"),
        totals={"_size": _RunningAggregate(F.count("*"), F.sum)},
        updates={name: local_rank + F.coalesce("_carry._size", F.lit(0))},
    )
