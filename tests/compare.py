"""Helpers for checking Spark results against independent reference implementations."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return pa.table(connection.sql(query))


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(data_type):
        return pa.timestamp("us")
    return pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type


def _normalize_table(data: DataFrame | pa.Table) -> pa.Table:
    """Strip time zones and nullability, then sort by the scalar columns, with floating-point columns last."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    table = pa.table(
        {
            name: table[name].cast(_normalize_type(table[name].type))
            for name in table.column_names
        }
    )
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal schemas and rows, ignoring row order. Floats are compared with atol=1e-9 and rtol=1e-12."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\n--- differs from ---\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col) == pc.list_value_length(
                expected_col
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert actual_col.is_null() == expected_col.is_null(), f"nulls differ in {name}"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-12,
                atol=1e-9,
                err_msg=name,
            )
        else:
            np.testing.assert_array_equal(
                actual_col.to_numpy(), expected_col.to_numpy(), err_msg=name
            )


def prefetch_results(
    request, param_names: tuple[str, ...], compute: Callable
) -> Iterator[dict[tuple, Future]]:
    """Submit ``compute`` for every selected test that uses the calling module-scoped fixture.

    Scheduling overhead dominates queries on small tables, so running a few concurrently is faster.
    """
    cases = [
        tuple(item.callspec.params[name] for name in param_names)
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(compute, *case) for case in dict.fromkeys(cases)}
    pool.shutdown(cancel_futures=True)


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC by comparing every positive row with every negative row."""
    differences = (
        scores[labels == 1].to_numpy()[:, None] - scores[labels == 0].to_numpy()
    )
    return float(np.mean((np.sign(differences) + 1) / 2))
