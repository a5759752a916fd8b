"""Exact, linearly interpolated quantiles for groups of any size, computed in two scans.

Spark's ``percentile`` holds all of a group's distinct values in one task. To avoid that, the first scan uses a
mergeable sketch to find a narrow bracket that must contain the quantile. The second scan clamps values to the
bracket's bounds, which preserves the ranks inside it. The remaining distinct values are passed to ``percentile``
if they fit in one task, and are otherwise counted and ranked across tasks.

Values must be finite doubles or null. Nulls are ignored.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.functions.sql import aggregate, double_literal
from faultcast.operators.joins import Lookup
from faultcast.operators.ordering import with_running_aggregates
from faultcast.session import task_rows
from faultcast.storage import materialize

# The sketch's rank error is at most n / _ACCURACY. The margin also covers both neighbours used for
# interpolation, provided that the group has at least _MIN_ROWS_TO_BRACKET values.
_ACCURACY = 1000
_MARGIN = 3 / _ACCURACY
_MIN_ROWS_TO_BRACKET = _ACCURACY
_BRACKET_SHARE = 2 * (_MARGIN + 1 / _ACCURACY)


class Quantile(NamedTuple):
    """The value at zero-based position ``level * (n - 1)`` among a column's ``n`` sorted values."""

    column: str
    level: float

    def estimate(self, accuracy: int = 10_000) -> str:
        """Return a single-scan approximate quantile expression with a rank error of at most ``n / accuracy``."""
        return f"percentile_approx({self.column}, {self.level}D, {accuracy})"

    def of_sorted(self, values: str) -> str:
        """Return an expression for the exact quantile of a sorted array without nulls."""
        position = f"({self.level}D * (size({values}) - 1))"
        return _interpolate(
            f"get({values}, int({position}))",
            f"get({values}, int(ceil({position})))",
            position,
        )


def _interpolate(low: str, high: str, position: str) -> str:
    return f"least({low} + ({high} - {low}) * ({position} - floor({position})), {high})"


def _bracket(quantile: Quantile) -> str:
    levels = f"array({max(quantile.level - _MARGIN, 0.0)}D, {min(quantile.level + _MARGIN, 1.0)}D)"
    sketch = f"percentile_approx({quantile.column}, {levels}, {_ACCURACY})"
    return f"if(count({quantile.column}) >= {_MIN_ROWS_TO_BRACKET}, {sketch}, NULL)"


def _clamp_to_bracket(quantile: Quantile, low: str, high: str) -> Quantile:
    value = quantile.column
    clamped = f"CASE WHEN {value} < {low} THEN {low} WHEN {value} > {high} THEN {high} ELSE {value} END"
    return Quantile(clamped, quantile.level)


def _compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    clamped: Mapping[str, Quantile],
    max_group_size: int,
) -> DataFrame:
    """Compute exact quantiles of clamped values, choosing the strategy from the size of the largest group."""
    group_cols = [*keys, "_slot"]
    values = ", ".join(quantile.column for quantile in clamped.values())
    exploded_df = df.selectExpr(
        *keys, f"posexplode(array({values})) AS (_slot, _value)"
    )
    counts_df = aggregate(exploded_df, [*group_cols, "_value"], {"_n": "count(_value)"})
    levels = [f"{quantile.level}D" for quantile in clamped.values()]

    max_distinct_values = min(
        max_group_size, max(_MIN_ROWS_TO_BRACKET, max_group_size * _BRACKET_SHARE)
    )
    if max_distinct_values <= task_rows(df.sparkSession):
        exprs = [
            f"percentile(_value, {level}, _n) FILTER (WHERE _slot = {slot})"
            for slot, level in enumerate(levels)
        ]
        return aggregate(counts_df, keys, dict(zip(clamped, exprs, strict=True)))

    counts_df = materialize(counts_df)
    position = f"get(array({', '.join(levels)}), _slot) * (sum(_n) - 1)"
    positions_df = materialize(
        aggregate(counts_df, group_cols, {"n_rows": "count(*)", "_position": position})
    )
    ranked_df = Lookup(positions_df, group_cols).matched(
        with_running_aggregates(
            counts_df, group_cols, ["_value"], {"_through": F.col("_n")}
        )
    )

    def build_quantile_expr(slot: int) -> str:
        low, high = (
            f"min(_value) FILTER (WHERE _slot = {slot} AND _through > {round_func}(_position))"
            for round_func in ("floor", "ceil")
        )
        return _interpolate(low, high, f"max(_position) FILTER (WHERE _slot = {slot})")

    return aggregate(
        ranked_df,
        keys,
        {name: build_quantile_expr(slot) for slot, name in enumerate(clamped)},
    )


def table_quantiles(
    df: DataFrame, quantiles: Mapping[str, Quantile]
) -> dict[str, float | None]:
    """Return exact quantiles over all rows, keyed by name. A column with no non-null values yields None."""
    brackets = {name: _bracket(quantile) for name, quantile in quantiles.items()}
    sketch_row = aggregate(df, [], {"n_rows": "count(*)", **brackets}).first()
    clamped = {
        name: _clamp_to_bracket(
            quantile, *map(double_literal, sketch_row[name] or (None, None))
        )
        for name, quantile in quantiles.items()
    }
    return _compute_exact_quantiles(df, [], clamped, sketch_row.n_rows).first().asDict()


def grouped_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Quantile],
    aggs: Mapping[str, str],
) -> DataFrame:
    """Return one row per group of non-null keys, with the regular aggregates ``aggs`` and exact quantiles."""
    brackets = {f"_{name}": _bracket(quantile) for name, quantile in quantiles.items()}
    sketch_df = materialize(
        aggregate(df, keys, {"n_rows": "count(*)", **aggs, **brackets})
    )
    lookup = Lookup(sketch_df.select(*keys, "n_rows", *brackets), keys)
    clamped = {
        name: _clamp_to_bracket(quantile, f"_{name}[0]", f"_{name}[1]")
        for name, quantile in quantiles.items()
    }
    exact_df = _compute_exact_quantiles(
        lookup.matched(df), keys, clamped, lookup.largest
    )
    return sketch_df.selectExpr(*keys, *aggs).join(exact_df, list(keys))
