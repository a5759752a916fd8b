"""Number parsing. NaN, infinite and unparseable values become null instead of raising."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from faultcast.functions.sql import quoted

# Wide enough for any unsigned 64-bit counter, and for seconds with nanosecond precision.
EXACT_DECIMAL = "decimal(29, 9)"

_DECIMAL_PATTERN = r"\A *[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)? *\z"


def _when_numeric(df: DataFrame, name: str, expr: str) -> Column:
    """Evaluate ``expr``, nulling non-decimal strings because Spark's cast also accepts ``12d`` and ``0x1p3``."""
    if isinstance(df.schema[name].dataType, StringType):
        expr = f"if({quoted(name)} RLIKE r'{_DECIMAL_PATTERN}', {expr}, NULL)"
    return F.expr(expr)


def number(df: DataFrame, name: str) -> Column:
    """Parse a numeric or string column as finite doubles."""
    cast_expr = f"try_cast({quoted(name)} AS double)"
    return _when_numeric(
        df, name, f"if(abs({cast_expr}) < double('inf'), {cast_expr}, NULL)"
    )


def exact_number(df: DataFrame, name: str) -> Column:
    """Parse like :func:`number` without losing precision, since counters and epochs can exceed a double's 53 bits."""
    target_type = (
        "bigint"
        if isinstance(df.schema[name].dataType, IntegralType)
        else EXACT_DECIMAL
    )
    return _when_numeric(df, name, f"try_cast({quoted(name)} AS {target_type})")


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def normal_noise(row_key: Column, seed: int, salt: str) -> Column:
    """Generate deterministic standard normal noise that depends only on the arguments.

    ``randn`` varies with partitioning and task retries, so this applies the Box-Muller transform
    to two hashes of the row key instead.
    """

    def draw_uniform(draw_index: int) -> Column:
        bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(f"{seed}/{salt}/{draw_index}"), row_key), 12
        )
        return (bits + 0.5) / float(2**52)

    return F.sqrt(-2 * F.log(draw_uniform(0))) * F.cos(2 * math.pi * draw_uniform(1))
