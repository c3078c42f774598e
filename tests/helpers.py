"""Test helpers for building input folders and comparing results."""

import csv
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from churnloom.operators.joins import BROADCAST_BYTES_SETTING
from churnloom.operators.skew import HOT_KEY_ROWS_SETTING
from churnloom.schemas import Table
from churnloom.sql_specs import sql_spec

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Simulate large inputs: disable broadcast joins and lower the hot key threshold to 12 rows.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    BROADCAST_BYTES_SETTING: 0,
    HOT_KEY_ROWS_SETTING: 12,
}


def write_rows(
    folder: Path, table: Table, rows: Iterable[Sequence], part: str = "0"
) -> None:
    """Write rows as a Parquet part file of a table in an input folder."""
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in table.types.items()]
    )
    table_dir = Path(folder) / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), table_dir / f"part-{part}.parquet"
    )


def read_rows(folder: str | Path, table: Table) -> list[tuple]:
    return as_tuples(
        pq.read_table(Path(folder) / f"{table.name}.parquet", columns=table.columns)
    )


def read_csv_records(path: Path) -> list[dict[str, str]]:
    """Read a CSV file or a folder of shards with the standard library parser, as an external tool would."""
    records = []
    for shard in sorted(path.glob("*.csv")) if path.is_dir() else [path]:
        with shard.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file, strict=True)
    return records


def run_sql(folder: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in an input folder."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(query).to_arrow_table()


def run_sql_spec(folder: str | Path, name: str) -> pa.Table:
    return run_sql(folder, sql_spec(name))


def as_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match in any order, counting duplicates and comparing floats within a tolerance."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        return repr(non_floats), [
            float(f"{value:.7g}") for value in row if isinstance(value, float)
        ]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right and type(left) is type(right)

    actual = sorted(as_tuples(actual), key=sort_key)
    expected = sorted(as_tuples(expected), key=sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_same_table(
    actual_df: DataFrame, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that the column names, types and rows match."""
    actual = actual_df.toArrow()
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_same_rows(actual, expected, tolerance)


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Stop(Exception):
    """Raised to simulate a job failing mid-run."""


def inject_failure_at(module, function_name: str):
    """Return a context manager that patches a function to raise Stop."""
    return mock.patch.object(module, function_name, side_effect=Stop)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
