from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cubewright import BusinessCalendar, Warehouse, jobs, plans, quality, sales
from cubewright.operators.sql import run_sql
from cubewright.schemas import FACTS, STORES, SchemaMismatchError
from cubewright.scratch import create_scratch_folder, scratch_scope
from cubewright.sinks import FolderTable
from cubewright.sources.delimited import read_delimited, write_delimited
from tests.awkward import EDGE_CASE_STRINGS
from tests.support import (
    assert_same_rows,
    data_folder,
    make_fact_row,
    create_table_df,
    get_physical_plan,
    create_test_warehouse,
    values,
)


def test_catalog_and_folder_sources_return_same_rows(spark):
    folder = data_folder("sf0.001")
    spark.sql("CREATE DATABASE market")
    spark.catalog.createTable(f"market.{FACTS}", f"{folder}/{FACTS}.parquet")
    catalog_result_df = sales.net_sales_daily(
        spark, Warehouse.in_catalog(spark, "market")
    )
    assert_same_rows(catalog_result_df, sales.net_sales_daily(spark, folder))


def test_daily_run_prunes_date_partitions(spark, tmp_path):
    facts_df = create_table_df(
        spark,
        FACTS,
        [
            make_fact_row(1, "2023-07-03"),
            make_fact_row(2, "2023-07-04"),
            make_fact_row(3, None),
        ],
    )
    facts_df.write.partitionBy("item_updated_at_dt").parquet(
        f"{tmp_path}/{FACTS}.parquet"
    )
    result_df = plans.updated_since_yesterday(spark, tmp_path)
    assert (result_df.columns, values(result_df, "sales_item_key")) == (
        facts_df.columns,
        [(2,)],
    )
    assert "PartitionFilters: [isnotnull(item_updated_at_dt" in get_physical_plan(
        result_df
    )


def test_namespace_must_be_plain_identifier(spark):
    with pytest.raises(ValueError, match="plain"):
        Warehouse.in_catalog(spark, "market; --")


def test_columns_are_matched_by_name_and_extra_columns_ignored(spark):
    stores_df = spark.sql("SELECT 'North' AS store_name, 1 AS floors, 7L AS store_key")
    assert values(Warehouse.of_frames({STORES: stores_df}).stores) == [(7, "North")]


def test_cube_preserves_input_types_regardless_of_column_name_case(spark):
    warehouse = create_test_warehouse(spark, [make_fact_row(1, seller_key=2622)])
    column_overrides = {
        "price": F.expr("0.1234::decimal(12,4)"),
        "seller_key": F.expr("int(seller_key)"),
    }
    facts_df = warehouse.facts.withColumns(column_overrides).toDF(
        *map(str.upper, warehouse.facts.columns)
    )
    staged_df = jobs.sales_cube_backfill(
        spark, warehouse.with_tables({FACTS: facts_df})
    )
    staged_df = staged_df.select("price", "seller_id", "shipping_by_module")
    assert [dtype for _, dtype in staged_df.dtypes] == [
        "decimal(12,4)",
        "int",
        "string",
    ]
    assert values(staged_df) == [(Decimal("0.1234"), 2622, "PL")]


def test_job_requires_only_columns_it_reads(spark, tmp_path):
    warehouse = create_test_warehouse(spark, [make_fact_row(1, status="complete")])
    pruned_warehouse = warehouse.with_tables(
        {FACTS: warehouse.facts.drop("deposit", "url_key")}
    )
    assert values(plans.nis_flag(spark, pruned_warehouse), "NIS_Value") == [(1,)]
    with pytest.raises((AnalysisException, SchemaMismatchError), match="url_key"):
        jobs.sales_cube_backfill(spark, pruned_warehouse, output=str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_schema_mismatch_fails_before_any_write(spark, tmp_path):
    facts_df = (
        create_table_df(spark, FACTS, []).drop("sku").withColumn("price", F.lit("12"))
    )
    with pytest.raises(
        SchemaMismatchError, match="sku is missing; price is string, not decimal"
    ):
        quality.facts_quarantine(
            spark, Warehouse.of_frames({FACTS: facts_df}), str(tmp_path)
        )
    assert not list(tmp_path.iterdir())


def test_union_of_accepted_and_quarantined_rows_equals_input(
    spark, awkward_folder, tmp_path
):
    for source in (data_folder("sf0.001"), awkward_folder):
        quality.facts_quarantine(spark, source, str(tmp_path))
    accepted_df = FolderTable(spark, tmp_path / "accepted_facts").read()
    quarantined_df = (
        FolderTable(spark, tmp_path / "quarantined_facts").read().drop("reasons")
    )
    assert_same_rows(
        accepted_df.union(quarantined_df),
        Warehouse.in_folder(spark, awkward_folder).facts,
    )


def test_delimited_round_trip_preserves_values(spark, tmp_path):
    non_string_rows = [
        (
            Decimal("-0.01"),
            date(1969, 12, 31),
            datetime(1969, 12, 31, 22, 0, 0, 1),
            1e-300,
        ),
        (
            Decimal("9999999999.99"),
            date(1582, 10, 10),
            datetime(2023, 4, 28, 0, 30),
            -3.0,
        ),
        (None, None, None, None),
    ]
    df = spark.createDataFrame(
        [
            (*row, text, text)
            for text in [*EDGE_CASE_STRINGS, None]
            for row in non_string_rows
        ],
        "amount decimal(12,2), day date, time timestamp_ntz, number double, a string, b string",
    )
    write_delimited(df, f"{tmp_path}/files")
    assert_same_rows(read_delimited(spark, f"{tmp_path}/files", df.schema), df)
    with pytest.raises(AnalysisException, match="already exists"):
        write_delimited(df, f"{tmp_path}/files")


# Synthetic records, deliberately malformed for this test.
@pytest.mark.parametrize("record", ["2", "2\ttwo\textra", "two\ttwo"])
def test_read_fails_on_malformed_record(spark, tmp_path, record):
    df = spark.sql("SELECT 1 AS number, 'one' AS word")
    write_delimited(df, f"{tmp_path}/files")
    (tmp_path / "files" / "more.txt").write_text(record + "\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED"):
        read_delimited(spark, f"{tmp_path}/files", df.schema).collect()


def test_run_sql_resolves_aliases_calendar_functions_and_bound_parameters(spark):
    statement = """
        SELECT date_diff_exc_weekend(day, :until), date_diff_exc_holiday(day, :until), :note, '{x}'
        FROM `my days`
    """
    dfs_by_alias = {"my days": spark.sql("SELECT DATE '2023-01-22' AS day")}
    # The note parameter is a synthetic SQL injection payload.
    parameters = {"until": date(2023, 1, 29), "note": "'; DROP TABLE product; --"}
    calendar = BusinessCalendar(holidays=[date(2023, 1, 25)])
    result_df = run_sql(spark, statement, dfs_by_alias, calendar, parameters)
    run_sql(spark, "SELECT 1", {}, BusinessCalendar(weekend=()))
    assert tuple(result_df.first()) == (5, 4, parameters["note"], "{x}")
    assert not spark.catalog.tableExists("`my days`")


def test_run_sql_restores_temp_view_shadowed_by_alias(spark):
    spark.range(3).createOrReplaceTempView("numbers")
    result_df = run_sql(
        spark, "FROM numbers", {"numbers": spark.range(5)}, BusinessCalendar()
    )
    assert (result_df.count(), spark.table("numbers").count()) == (5, 3)


def test_scratch_scope_deletes_only_its_own_folders(spark):
    unscoped_dir = Path(urlparse(create_scratch_folder(spark, "test")).path)
    with scratch_scope():
        scoped_dir = Path(urlparse(create_scratch_folder(spark, "test")).path)
        assert scoped_dir.is_dir()
    assert unscoped_dir.is_dir() and not scoped_dir.exists()


def test_scratch_folder_requires_shared_directory_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(sparkContext=stub_context, conf={}), "test"
        )
