"""Tests that sketch estimates match exact results within their stated error bounds."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from cubewright import Warehouse, sketches
from cubewright.plain_sql import load_plain_sql
from cubewright.schemas import FACTS
from tests.support import (
    assert_same_rows,
    data_folder,
    make_fact_row,
    create_test_warehouse,
    run_duckdb_query,
    values,
)


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request):
    if request.param == "sample":
        return data_folder("sf0.1")
    return request.getfixturevalue(f"{request.param}_folder")


def query_exact_rows(query_name, folder):
    return [
        tuple(row.values())
        for row in run_duckdb_query(load_plain_sql(query_name), folder).to_pylist()
    ]


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    hours_by_group = {
        (scope, seller): hours
        for scope, seller, hours in query_exact_rows("delivery_hours", folder)
    }
    estimates = values(sketches.approx_delivery_quantiles(spark, folder))
    assert len(estimates) == len(hours_by_group)
    for scope, seller, n, *quantiles in estimates:
        sorted_hours = hours_by_group[scope, seller]
        assert n == len(sorted_hours) and quantiles == sorted(quantiles)
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((q - 0.005) * n), 1)
            max_rank = math.ceil((q + 0.005) * n)
            assert (
                sorted_hours[min_rank - 1] - 1e-9
                <= estimate
                <= sorted_hours[max_rank - 1] + 1e-9
            )


def test_distinct_counts_are_within_five_percent(spark, folder):
    exact_counts = {
        (region, day): counts
        for region, day, *counts in query_exact_rows("active_orders", folder)
    }
    estimates = values(sketches.approx_active_orders(spark, folder))
    assert len(estimates) == len(exact_counts)
    for region, day, row_count, *approx_distinct in estimates:
        exact_row_count, *exact_distinct = exact_counts[region, day]
        assert row_count == exact_row_count
        for estimate, count in zip(approx_distinct, exact_distinct):
            assert abs(estimate - count) <= (max(0.05 * count, 2) if count else 0)


def test_distinct_counts_ignore_duplicates_and_row_order(spark):
    facts_df = Warehouse.in_folder(spark, data_folder("sf0.1")).facts
    facts_df = facts_df.withColumn("region_name", F.lit("one busy region"))
    expected_df, actual_df = (
        sketches.approx_active_orders(spark, Warehouse.of_frames({FACTS: df})).drop(
            "row_count"
        )
        for df in (facts_df, facts_df.union(facts_df).repartition(5))
    )
    assert_same_rows(actual_df, expected_df)


def test_stored_sketches_are_updated_incrementally(spark, tmp_path):
    def estimate_active_orders(*facts):
        options = {"since": date(2023, 3, 2), "output": str(tmp_path)}
        result_df = sketches.approx_active_orders(
            spark, create_test_warehouse(spark, facts), **options
        )
        return values(result_df, "row_count", "order_estimate")

    first_row = make_fact_row(1, "2023-03-01", order_key=1)
    second_row = make_fact_row(2, "2023-03-02", order_key=1)
    assert estimate_active_orders(first_row, second_row) == [(1, 1), (2, 1)]
    assert estimate_active_orders(
        second_row, make_fact_row(3, "2023-03-02", order_key=2)
    ) == [(1, 1), (3, 2)]


def test_heavy_hitter_skus_are_found_with_exact_counts(spark, folder):
    assert values(sketches.approx_heavy_skus(spark, folder)) == sorted(
        query_exact_rows("heavy_skus", folder)
    )
