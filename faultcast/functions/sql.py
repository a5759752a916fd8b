"""Helpers for building expression lists as SQL strings.

Wide lists, such as one expression per feature, are passed to Spark as strings: building them from
``Column`` objects takes several JVM calls per expression, which adds seconds to every plan.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float | None) -> str:
    """Return an exact SQL double literal. A bare ``0.1`` would be parsed as a decimal."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def double_array(names: Sequence[str]) -> str:
    """Return SQL that combines numeric and boolean columns into one array of doubles."""
    return "array(" + ", ".join(f"double({quoted(name)})" for name in names) + ")"


def floor_div(value: str, divisor: int) -> str:
    """Return SQL for floor division, which keeps timestamps before 1970 aligned to the same grid."""
    return f"((({value}) - pmod({value}, {divisor})) div {divisor})"


def _named(expressions: Mapping[str, str]) -> list[str]:
    return [f"{expr} AS {quoted(name)}" for name, expr in expressions.items()]


def aggregate(
    df: DataFrame, keys: Sequence[str], expressions: Mapping[str, str]
) -> DataFrame:
    """Group by ``keys`` and compute the named SQL aggregate expressions."""
    return df.groupBy(*keys).agg(*map(F.expr, _named(expressions)))


def aggregate_to_rows(
    df: DataFrame, row_aggs: Sequence[Mapping[str, str]]
) -> DataFrame:
    """Compute named global aggregates in a single scan, returning one row per mapping in ``row_aggs``."""
    structs = [f"struct({', '.join(_named(aggs))})" for aggs in row_aggs]
    return df.selectExpr(f"array({', '.join(structs)}) AS entries").selectExpr(
        "inline(entries)"
    )


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column whose expensive expression is not re-evaluated by a downstream filter.

    Catalyst inlines a regular column's expression into the filter, evaluating it twice. Wrapping it in a
    generator prevents that. Filters on the other columns are still pushed down.
    """
    return df.withColumn(name, F.explode(F.array(value)))
