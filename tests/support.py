"""Helpers for building test inputs and comparing results with reference SQL or expected rows."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from types import ModuleType
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, StructType

from laborcost.sources.inputs import INPUT_SCHEMAS


def shared_data_dir(scale: str) -> str:
    """Return the shared test data directory for a scale factor, such as 'sf0.01'."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def stopping_at(module: ModuleType, step: str, after: bool = False) -> Iterator[None]:
    """Inject a failure just before or after the module's `step` function runs, and assert that the block raises it."""
    original_step = getattr(module, step)

    def inject_failure(*args, **kwargs):
        if after:
            original_step(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with patch.object(module, step, inject_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def write_csv(path: Path, *lines: str) -> Path:
    """Write the lines to a file, creating parent directories as needed, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))
    return path


def get_file_mtimes(directory: Path) -> dict[str, int]:
    """Return the modification time of every file under a directory, for checking that a step changed nothing."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in directory.rglob("*")
        if path.is_file()
    }


def make_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows. Dates may be given as ISO strings."""

    def coerce_value(value, field):
        return (
            date.fromisoformat(value)
            if isinstance(field.dataType, DateType) and isinstance(value, str)
            else value
        )

    records = [
        {
            field.name: coerce_value(value, field)
            for value, field in zip(row, schema, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame from rows. Dates may be given as ISO strings."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_data_folder(directory: Path, **tables: Iterable[Sequence]) -> str:
    """Write every input table as Parquet and return the directory path. Unspecified tables are empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.pop(name, [])),
            directory / f"{name}.parquet",
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(directory)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as sorted tuples, with dates as ISO strings."""
    table = _to_arrow(result)
    columns = [
        column.cast(pa.string()) if pa.types.is_date(column.type) else column
        for column in table.columns
    ]
    return sort_rows(zip(*[column.to_pylist() for column in columns]))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls first. Floats only break ties, since they may differ by rounding error."""

    def sort_key(row: tuple) -> tuple:
        exact_keys = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_keys, [
            math.inf if math.isnan(value) else value
            for value in row
            if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[Sequence]) -> None:
    """Assert that the result has exactly the expected rows, in any order, with a float tolerance of 1e-9."""
    actual_rows = collect_sorted_rows(result)
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            _is_close(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} is not {expected_row}"
    min_len = min(len(actual_rows), len(expected_rows))
    assert len(actual_rows) == len(
        expected_rows
    ), f"extra rows: {actual_rows[min_len:][:5]}, missing rows: {expected_rows[min_len:][:5]}"


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that the result has the same column names, types and rows as the SQL query's output."""
    actual = _to_arrow(result)
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} is not {expected.schema.types}"
    assert_rows(actual, collect_sorted_rows(expected))


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
