"""Test helpers for building small tables and comparing Spark results against DuckDB."""

import io
import math
from contextlib import redirect_stdout
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from auditmarts.sources.inputs import SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
    "VARCHAR[]": "array<string>",
    "BIGINT[]": "array<bigint>",
}


def arrow_table(name: str, records: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def records(columns: str, *rows: tuple) -> list[dict]:
    """Convert row tuples to dicts keyed by the comma-separated names in ``columns``."""
    return [dict(zip(columns.split(", "), row, strict=True)) for row in rows]


def table(spark, name: str, columns: str = "", *rows: tuple) -> DataFrame:
    """Create an input table from the given rows, filling unspecified columns with nulls."""
    return spark.createDataFrame(
        arrow_table(name, records(columns, *rows)), SCHEMAS[name]
    )


def write_tables(data_dir: Path, **records_by_table: list[dict]) -> str:
    """Write all input tables to ``data_dir`` as Parquet and return its path. Unspecified tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, records_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_records(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def sort_rows(rows) -> list[tuple]:
    """Return the rows as a sorted list of tuples, with nulls first."""

    def sort_key(value):
        if isinstance(value, (list, tuple)):
            return True, [sort_key(item) for item in value]
        return value is not None, value

    return sorted(map(tuple, rows), key=sort_key)


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    selected = df.select(*columns) if columns else df
    return sort_rows(
        zip(*[column.to_pylist() for column in selected.toArrow().columns])
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` matches the DuckDB query's schema and rows, ignoring row order and float rounding error."""
    relation = connect_duckdb(data_dir).sql(query)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
    ]
    assert df.dtypes == list(zip(relation.columns, types))
    actual = rows_of(df)
    expected = sort_rows(relation.fetchall())
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted} in {data_dir}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)} in {data_dir}"


def inject_failure(df: DataFrame) -> DataFrame:
    """Return ``df`` with a filter that raises an error when any row is evaluated."""
    error_expr = F.raise_error(
        F.concat_ws(" ", F.lit("broken on purpose at"), df.columns[0])
    )
    return df.where(error_expr.cast("boolean"))


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
