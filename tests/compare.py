"""Helpers to inspect Spark results and compare them with DuckDB's, ignoring row order."""

import math
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from threading import Lock
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession

from hirelake.sources.tables import literal_table


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(statement))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def evaluate_expression(
    spark: SparkSession, schema: str, rows: list[tuple], expression: Column
) -> list:
    """Return the expression's value for each input row."""
    return [
        row[0]
        for row in literal_table(spark, rows, schema).select(expression).collect()
    ]


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the query plan of every Parquet write inside the block."""
    plans = []
    original_write = DataFrameWriter.parquet
    stdout_lock = Lock()

    def record_and_write(writer: DataFrameWriter, *args):
        with stdout_lock:
            plans.append(f"Writes {writer._df.columns}\n{explain_plan(writer._df)}")
        return original_write(writer, *args)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        yield plans


def shuffled_columns(plan: str) -> list[str]:
    """Return the input columns of each shuffle exchange in a plan."""
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {normalize_type(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows with float columns last in the sort key, since the engines may round differently."""
    column_order = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.field(i).type),
    )
    rows = zip(*[column.to_pylist() for column in table.columns])
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in column_order]
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
