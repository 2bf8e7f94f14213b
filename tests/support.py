"""Helpers for comparing query results with expected rows and with reference SQL run in DuckDB."""

from __future__ import annotations

import io
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, redirect_stdout
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shiftlake.named_queries import Query, get_query_sql, with_shared_ctes
from shiftlake.sources.schemas import Table


class Stop(Exception):
    """Raised to simulate a job's process being killed."""


def expect_stop() -> AbstractContextManager:
    return pytest.raises((Stop, StreamingQueryException), match="stopped by the test")


@contextmanager
def stopped_at(
    owner: object, name: str, call: int = 1, *, after: bool = False
) -> Iterator[None]:
    """Patch `owner.name` to raise `Stop`, and assert that the block fails with it.

    The failure is injected before call number `call`, or just after it if `after` is set.
    """
    original = getattr(owner, name)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stop("stopped by the test")

    with mock.patch.object(owner, name, inject_failure), expect_stop():
        yield


def sample_data_dir(scale_factor: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def make_df(spark: SparkSession, columns: str, rows: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame from space-separated column names and rows, inferring the types."""
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=columns.split())
    )


def make_input_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with an input table's schema, filling omitted columns with null."""
    return spark.createDataFrame(to_arrow_table(table, rows), table.schema)


def to_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def write_input(
    data_dir: Path, table: Table, rows: Iterable[dict], files: int = 1
) -> None:
    """Append rows to an input table stored as a directory of Parquet files."""
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    rows = list(rows)
    num_existing_files = len(list(table_dir.iterdir()))
    for part in range(files):
        pq.write_table(
            to_arrow_table(table, rows[part::files]),
            table_dir / f"{num_existing_files + part}.parquet",
        )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def write_files(root: Path, text_by_path: Mapping[str, str]) -> None:
    for path, text in text_by_path.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(text.encode("utf-8"))


def write_uncommitted_rows(df: DataFrame, table_dir: str, partition: str = "") -> None:
    """Write rows under `_temporary` to simulate a job killed between task commit and job commit."""
    task_dir = Path(table_dir, "_temporary/0/task_20241105_0001_m_000000", partition)
    task_dir.mkdir(parents=True)
    pq.write_table(df.toArrow(), task_dir / "part-killed.parquet")


def read_files(root: Path) -> dict[str, bytes]:
    """Return the contents of every file under `root`, keyed by relative path."""
    files = (path for path in root.rglob("*") if path.is_file())
    return {str(path.relative_to(root)): path.read_bytes() for path in files}


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
        return connection.sql(statement).to_arrow_table()


def run_sql_to_pandas(statement: str, data_dir: str) -> pd.DataFrame:
    """Run a statement that may use the reference SQL's shared CTEs; return a pandas DataFrame."""
    return run_sql(with_shared_ctes(statement), data_dir).to_pandas()


def assert_matches_sql(spark: SparkSession, query: Query, data_dir: str) -> None:
    assert_same_rows(
        query(spark, data_dir).toArrow(), run_sql(get_query_sql(query), data_dir)
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and small float differences."""
    assert actual.column_names == expected.column_names
    assert [_normalize_type(t) for t in actual.schema.types] == [
        _normalize_type(t) for t in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert pc.is_null(actual_col).equals(pc.is_null(expected_col)), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist())
            raise AssertionError(
                f"{name}: {next(pair for pair in pairs if pair[0] != pair[1])}"
            )


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list<{data_type.value_type}>"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sort_table(table: pa.Table) -> pa.Table:
    def to_comparable(column: pa.ChunkedArray) -> pa.ChunkedArray:
        if pa.types.is_list(column.type):
            return pc.binary_join(column.cast(pa.list_(pa.string())), "\n")
        return column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column

    table = pa.table({name: to_comparable(table[name]) for name in table.column_names})
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = {
        name: table[name] for name in table.column_names if name not in float_columns
    }
    sort_keys |= {name: pc.round(table[name], 6) for name in float_columns}
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )
