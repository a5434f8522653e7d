"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cubewright import MarketPolicy, Warehouse
from cubewright.filesystem import HadoopPath
from cubewright.schemas import FACTS, SCHEMAS

Row = Mapping[str, Any] | tuple

# Spark settings that force small inputs through the code paths used for large datasets.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def data_folder(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def _coerce_value(value: Any, data_type: pa.DataType) -> Any:
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_date(data_type):
        return date.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value)
    return value


def create_arrow_table(table_name: str, rows: Iterable[Row]) -> pa.Table:
    """Build an input table in Arrow format. Omitted columns are null; dates may be ISO strings."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    typed_records = [
        {key: _coerce_value(row[key], schema.field(key).type) for key in row}
        for row in records
    ]
    return pa.Table.from_pylist(typed_records, schema)


def create_table_df(
    spark: SparkSession, table_name: str, rows: Iterable[Row]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def create_test_warehouse(
    spark: SparkSession,
    facts: Iterable[Row] = (),
    policy: MarketPolicy = MarketPolicy(),
    **lookups: Iterable[Row],
) -> Warehouse:
    """Create a warehouse from the given rows. Unspecified tables are empty."""
    tables = {FACTS: facts, **lookups}
    return Warehouse(
        lambda name: create_table_df(spark, name, tables.get(name, ())), policy
    )


def write_tables(folder: Path, tables: Mapping[str, Iterable[Row]]) -> str:
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def make_fact_row(
    key: int, updated: str | None = "2023-03-01 10:00:00", **columns: Any
) -> dict[str, Any]:
    """Build a fact row, deriving its update date from the update timestamp."""
    update_fields = {
        "item_updated_at_ts": updated,
        "item_updated_at_dt": updated and updated[:10],
    }
    return {"sales_item_key": key, **update_fields, **columns}


def run_duckdb_query(query: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `folder`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return pa.table(connection.sql(query))


def values(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic sort order, nulls first."""
    if columns:
        data = data.select(list(columns))
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    table = table.sort_by(sort_keys, null_placement="at_start")
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _values_equal(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, including duplicates and ignoring row order."""
    assert actual.schema.names == expected.schema.names
    actual_rows = values(actual)
    expected_rows = values(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            cells = zip(actual.schema.names, actual_row, expected_row)
            differences = {
                name: pair for name, *pair in cells if not _values_equal(*pair)
            }
            assert (
                not differences
            ), f"{differences} in the row that starts {actual_row[:3]}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of each DataFrame written to Parquet within the context."""
    physical_plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(
        writer: DataFrameWriter, *args: Any, **kwargs: Any
    ) -> None:
        physical_plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield physical_plans


class Stopped(Exception):
    """A failure injected by a test."""


@contextmanager
def stop_before_commit(table: str) -> Iterator[None]:
    """Fail every commit to the named FolderTable after its data files have been written."""
    original_create_text = HadoopPath.create_text

    def fail_on_manifest_write(path: HadoopPath, text: str) -> None:
        if f"/{table}/manifests/" in str(path):
            raise Stopped
        original_create_text(path, text)

    with patch.object(HadoopPath, "create_text", fail_on_manifest_write):
        yield
