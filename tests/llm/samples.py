"""Synthetic text and small DataFrames for the corpus tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.session import create_local_df

SYLLABLES = {
    "en": "the and ing th er on wh ly ed st".split(),
    "de": "der sch ung ein ch keit ü zu pf ge".split(),
    "fi": "kka aa ssa ää lla inen tt uu jo ksi".split(),
}


def generate_words(seed: int, n: int, lang: str = "en") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n)
    ]


def prose(seed: int, n: int, lang: str = "en") -> str:
    return " ".join(generate_words(seed, n, lang))


def junk(seed: int, n: int, lang: str = "en") -> str:
    return " ".join(f"{word.upper()}$$$" for word in generate_words(seed, n, lang))


def add_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add dummy columns whose names collide with those an operator uses."""
    return df.withColumns(dict.fromkeys(column_names, F.lit("clash")))


def documents(spark, texts: Iterable[str | None]) -> DataFrame:
    return create_local_df(spark, enumerate(texts), "doc_id long, text string")


def vectors(spark, rows: Iterable[tuple], element_type: str = "double") -> DataFrame:
    df = create_local_df(spark, rows, f"vec_id long, embedding array<{element_type}>")
    return add_conflicting_columns(df, "vector", "score", "rank", "shard", "query_id")


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()
