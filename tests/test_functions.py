import re
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultcast.functions.numbers import clip, normal_noise, number
from faultcast.functions.times import (
    infer_timestamp,
    parse_time,
    read_time,
    utc_date,
    utc_hour,
)
from faultcast.session import create_local_df
from tests.odd_tables import INVALID_TIMESTAMPS, INF, NAN


def micros(*parts: int) -> int:
    return (datetime(*parts) - datetime(1970, 1, 1)) // timedelta(microseconds=1)


def evaluate(spark, values, data_type, build_expr) -> list:
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(build_expr(df)).collect()]


def test_equivalent_timestamp_formats_parse_to_same_instant(spark):
    texts = [
        "2024-11-08T21:00:00.5Z",
        "2024/11/08 21:00:00.500000",
        "2024-11-09T02:30:00.50+05:30",
    ]
    parsed = evaluate(
        spark, texts, "string", lambda df: F.unix_micros(parse_time(df.value))
    )
    assert parsed == [micros(2024, 11, 8, 21, 0, 0, 500_000)] * 3


def test_invalid_timestamps_parse_to_null(spark):
    texts = [
        *INVALID_TIMESTAMPS,
        "2024-11-08T21:00:00Z\n",
        "２０２４-11-08T21:00:00Z",
        "2023-02-29T00:00:00",
    ]
    assert set(evaluate(spark, texts, "string", lambda df: parse_time(df.value))) == {
        None
    }


@pytest.mark.parametrize(
    ("kind", "values", "expected"),
    [
        (
            "bigint",
            [1_700_000_000, 999_999_999_999, None],
            [1_700_000_000_000_000, None, None],
        ),
        ("bigint", [10**12, 5], [10**15, 5000]),
        ("bigint", [10**15, 5], [10**15, 5]),
        ("bigint", [10**18 + 1999, -1], [10**15 + 1, -1]),
        ("double", [1_700_000_000.25, NAN, INF], [1_700_000_000_250_000, None, None]),
        (
            "string",
            ["1700000000123456789", "n/a", "-0.5"],
            [1_700_000_000_123_456, None, -1],
        ),
        (
            "string",
            ["1700000000", "1970-01-01 00:00:01"],
            [1_700_000_000_000_000, 1_000_000],
        ),
        (
            "timestamp_ntz",
            [datetime(2024, 1, 1, 0, 0, 0, 7)],
            [micros(2024, 1, 1, 0, 0, 0, 7)],
        ),
    ],
)
def test_epoch_unit_is_inferred_from_column_max(spark, kind, values, expected):
    assert (
        evaluate(
            spark, values, kind, lambda df: F.unix_micros(infer_timestamp(df, "value"))
        )
        == expected
    )


def test_custom_time_formats_are_opt_in_and_default_to_utc(spark):
    texts = [
        "2024-11-08T23:00:00.000000999+0200",
        "2024-11-08 21:00",
        "1731099600000",
        "2024/11/08 21:00:00",
        "soon",
    ]
    formats = ["yyyy-MM-dd'T'HH:mm:ss.SSSSSSSSSZ", "yyyy-MM-dd HH:mm", "epoch_ms"]
    expected_micros = micros(2024, 11, 8, 21, 0, 0, 0)

    def parse_with_formats(time_formats: list[str] | None) -> list:
        return evaluate(
            spark,
            texts,
            "string",
            lambda df: F.unix_micros(read_time(df, "value", time_formats)),
        )

    assert parse_with_formats(formats) == [expected_micros] * 4 + [None]
    assert parse_with_formats(None) == [None] * 3 + [expected_micros, None]


def generate_mutations(seeds: list[str], alphabet: str) -> list[str]:
    """Generate synthetic fuzz inputs: every single-character insertion, deletion and substitution of the seeds."""
    edits = [
        (text, pos, char)
        for text in seeds
        for pos in range(len(text) + 1)
        for char in ("", *alphabet)
    ]
    return sorted(
        {
            text[:pos] + char + text[pos + n_deleted :]
            for text, pos, char in edits
            for n_deleted in (0, 1)
        }
    )


def test_timestamp_parsing_matches_python_on_fuzzed_input(spark):
    def parse_with_python(text: str) -> int | None:
        digit_pattern = re.sub("[0-9]", "9", text)
        if not re.fullmatch(
            r"9999([-/])99\1(99)[T ]99:99:99(\.9{1,6})?(Z|[+-]99:99)?", digit_pattern
        ):
            return None
        try:
            timestamp = datetime.fromisoformat(text.replace("/", "-"))
        except ValueError:
            return None
        offset = timestamp.utcoffset() or timedelta()
        if abs(offset) > timedelta(hours=18) or (offset and text[-2] > "5"):
            return None
        return (
            timestamp.replace(tzinfo=None) - datetime(1970, 1, 1) - offset
        ) // timedelta(microseconds=1)

    seeds = [
        "2024-02-29T23:59:59Z",
        "1969/12/31 00:00:00.12345",
        "2023-11-30 10:20:30-05:30",
    ]
    texts = generate_mutations(seeds, "01369-/:+.TZz \t\n")
    parsed = evaluate(
        spark, texts, "string", lambda df: F.unix_micros(parse_time(df.value))
    )
    assert dict(zip(texts, parsed, strict=True)) == {
        text: parse_with_python(text) for text in texts
    }


def test_number_parsing_matches_python_on_fuzzed_input(spark):
    def parse_with_python(text: str) -> float | None:
        try:
            return float(text) if np.isfinite(float(text)) else None
        except ValueError:
            return None

    texts = generate_mutations(["12.5", "-1e30", ".5E-3", "+7"], "09+-.eEdfx ,")
    parsed = evaluate(spark, texts, "string", lambda df: number(df, "value"))
    assert dict(zip(texts, parsed, strict=True)) == {
        text: parse_with_python(text) for text in texts
    }


def test_date_and_hour_truncation_use_utc(spark):
    timestamps = [
        datetime(2024, 3, 30, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 30, tzinfo=UTC),
    ]
    assert evaluate(spark, timestamps, "timestamp", lambda _: utc_date("value")) == [
        ts.date() for ts in timestamps
    ]
    hours = evaluate(
        spark, timestamps, "timestamp", lambda _: F.unix_micros(utc_hour("value"))
    )
    assert hours == [micros(2024, 3, 30, 23), micros(1969, 12, 31, 23)]


def test_number_parses_only_finite_decimal_strings(spark):
    valid = {" 64 ": 64.0, "-1.5e3": -1500.0, "+.5": 0.5, "7.": 7.0}
    invalid = [None, "", "12k", "12d", "0x10", "NaN", "inf", "1e999", "1 2", "."]
    parsed = evaluate(
        spark, [*valid, *invalid], "string", lambda df: number(df, "value")
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_clip_preserves_null(spark):
    clipped = evaluate(
        spark,
        [-1.0, 50.0, 101.0, None],
        "double",
        lambda df: clip(df.value, 0.0, 100.0),
    )
    assert clipped == [0.0, 50.0, 100.0, None]


def test_noise_is_standard_normal_and_independent_of_partitioning(spark):
    def sample_noise(n_partitions: int, seed: int) -> np.ndarray:
        df = spark.range(20_000).repartition(n_partitions)
        noise_df = df.withColumn("noise", normal_noise(df.id, seed, "test"))
        return noise_df.toArrow().sort_by("id")["noise"].to_numpy()

    noise = sample_noise(1, seed=7)
    assert abs(noise.mean()) < 0.03 and abs(noise.std() - 1) < 0.03
    assert abs(np.mean(np.abs(noise) > 1.96) - 0.05) < 0.01
    assert abs(np.corrcoef(noise[1:], noise[:-1])[0, 1]) < 0.03
    assert np.array_equal(noise, sample_noise(5, seed=7))
    assert abs(np.corrcoef(noise, sample_noise(1, seed=8))[0, 1]) < 0.03
