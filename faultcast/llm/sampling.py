"""Size-bounded sampling for model fitting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(
    df: DataFrame, key_col: str, size: int, n_distinct: int | None = None
) -> DataFrame:
    """Sample up to ``size`` rows, one per distinct ``key_col`` value, keeping the lowest hashes (``draw``).

    The sample is independent of partitioning. A hash threshold derived from the distinct count, which is
    estimated unless provided, filters out nearly all rows before the shuffle.
    """
    hashed = df.withColumn("draw", F.shiftrightunsigned(F.xxhash64(key_col), 1))
    if n_distinct is None:
        (n_distinct,) = hashed.select(F.approx_count_distinct("draw")).first()
    fraction = 2 * size / max(n_distinct, 1)
    return (
        hashed.filter(F.col("draw") < fraction * 2.0**63)
        .dropDuplicates(["draw"])
        .orderBy("draw")
        .limit(size)
    )
