"""Test helpers for comparing results and inspecting query plans."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellweave.sources.tables import SCHEMAS, table_path

MONDAY = datetime(2026, 9, 21, tzinfo=UTC)


def at(**offset: float) -> datetime:
    """Return the timestamp at ``offset`` from the start of the reporting week."""
    return MONDAY + timedelta(**offset)


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows``; ``schema`` is a DDL string or an input table name."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_inputs(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables as Parquet under ``data_dir``; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the input tables under ``data_dir``."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as a sorted list of plain tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [map(_normalize_value, column.to_pylist()) for column in table.columns]
    return sorted(zip(*columns, strict=True), key=_row_sort_key)


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, comparing floats to about nine digits."""
    actual_rows = collect_sorted_rows(result)
    expected_rows = sorted(map(_normalize_value, expected), key=_row_sort_key)
    for got, want in zip(actual_rows, expected_rows, strict=False):
        assert got == want or _is_close(got, want), f"{got} instead of {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that columns and rows match the output of ``sql``, and return the row count."""
    expected = run_sql(sql, data_dir)
    assert_same_table(result.toArrow(), expected)
    return expected.num_rows


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that large tables match; a column-wise version of :func:`assert_rows`."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    order_by = ", ".join(
        f'"{name}"' for name in sorted(actual.column_names, key=float_cols.__contains__)
    )
    actual, expected = (
        duckdb.from_arrow(table).order(order_by).to_arrow_table()
        for table in (actual, expected)
    )
    for name in actual.column_names:
        got, want = actual[name], expected[name]
        if name in float_cols:
            assert got.is_null().equals(want.is_null()), f"the nulls of {name} differ"
            np.testing.assert_allclose(got, want, rtol=1e-9, atol=1e-8, err_msg=name)
        elif not got.equals(want):
            assert_rows(actual, collect_sorted_rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text, including AQE changes once ``df`` has been executed."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Override Spark session config for the duration of a ``with`` block."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _row_sort_key(row: tuple) -> tuple:
    non_float_key = [
        () if v is None else (0,) if isinstance(v, float) else (v,) for v in row
    ]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _is_close(got: object, want: object) -> bool:
    if isinstance(got, tuple) and isinstance(want, tuple):
        return len(got) == len(want) and all(map(_is_close, got, want))
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-8)
    return got == want
