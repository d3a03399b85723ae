"""Helpers for building test tables and comparing Spark results with reference SQL."""

import math
import os
import re
from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardmill.session import temporary_settings
from wardmill.sources.schemas import DATE, MONEY, SCHEMAS, TIME

_PARSERS = {TIME: datetime.fromisoformat, DATE: date.fromisoformat, MONEY: Decimal}


def get_sample_dir(name: str) -> str:
    """Return the path of the named sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an upstream table from partial rows. Timestamps, dates and decimals may be strings."""
    schema = SCHEMAS[table_name]

    def parse_value(name: str, value):
        parser = _PARSERS.get(schema[name].dataType)
        return parser(value) if parser and isinstance(value, str) else value

    defaults = {"loaded_at": "2024-06-01"} if "loaded_at" in schema.names else {}
    records = [
        {name: parse_value(name, value) for name, value in (defaults | row).items()}
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_upstream_df(spark: SparkSession, table_name: str, *rows: dict) -> DataFrame:
    """Build an upstream DataFrame. Omitted columns, except ``loaded_at``, default to null."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def make_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a small DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_upstream_tables(output_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all upstream tables to ``output_dir`` as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the upstream tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [table.column(name).to_pylist() for name in columns or table.column_names]

    def sort_key(row: tuple) -> list:
        return [
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
        ]

    return sorted(zip(*values), key=sort_key)


def assert_tables_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, within floating-point tolerance."""
    actual = actual.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"


def get_file_mtimes(directory: Path | str) -> dict[str, int]:
    """Map each Parquet file under ``directory`` to its modification time."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*.parquet")
    }


def count_column_scans(df: DataFrame, column: str) -> int:
    """Count file scans of ``column`` in the physical plan. A reused exchange counts once."""
    with temporary_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        plan = df.select("*")._jdf.queryExecution().executedPlan().toString()
    return len(re.findall(rf"FileScan \w+ \[[^]]*\b{column}#", plan))


def inject_merge_failure():
    """Make merges fail after partitions are cleared but before the new files are moved in."""
    error = OSError("a stop made up for the test")
    return patch("wardmill.sources.stored_table._install", side_effect=error)


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-13)
    return a == b
