"""Test the scalable operators against reference implementations in plain Spark or Python."""

import random
import re
from datetime import date, timedelta
from decimal import Decimal
from itertools import groupby
from unittest.mock import patch

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cubewright.operators.joins import (
    RangeCondition,
    fanout_join,
    fits_broadcast,
    join_on,
    lookup_join,
)
from cubewright.operators.ordering import BlockWindow
from cubewright.operators.subtotals import cube_grouping_sets, compute_subtotals
from cubewright.operators.terms import (
    END,
    TERM_COLUMNS,
    compute_coverage_depths,
    resolve_effective_terms,
    join_days_to_runs,
)
from cubewright.schemas import DATED_TERMS, SCHEMAS
from cubewright.session import session_settings
from tests.support import assert_same_rows, create_table_df, get_physical_plan, values


def max_partition_fraction(df):
    sizes = [size for _, size in values(df.groupBy(F.spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_lookup_join_matches_unsalted_join(spark, as_if_large, how, nulls_match):
    df = spark.range(0, 600, 1, 8).selectExpr("id", "array(1, NULL, id)[id % 3] AS k")
    ranges = [(1, 10, 600), (1, 400, 600), (5, 0, 600), (None, 7, 600)]
    lookup = spark.createDataFrame(ranges, "k int, low int, high int")
    options = {"where": RangeCondition("id", "low", "high"), "nulls_match": nulls_match}
    expected = join_on(df, lookup, ["k"], how, **options)
    assert_same_rows(lookup_join(df, lookup, ["k"], how, **options), expected)


@pytest.mark.parametrize("where", [None, RangeCondition("id", "low", "high")])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salting_both_sides_matches_unsalted_join(
    spark, as_if_large, where, nulls_match
):
    # Key 1 is hot on the left side, 2 and null in the lookup, and 3 on both sides.
    df = spark.range(0, 300, 1, 8).selectExpr(
        "id", "array(1, 3, nullif(id % 20, 0))[id % 3] k"
    )
    lookup = spark.range(0, 200, 1, 8).selectExpr(
        "array(2, 3, NULL, id div 4)[id % 4] AS k",
        "id div 16 AS low",
        "id div 16 * 16 AS high",
    )
    options = {"where": where, "nulls_match": nulls_match}
    expected = join_on(df, lookup, ["k"], "left", **options)
    assert_same_rows(fanout_join(df, lookup, ["k"], **options), expected)


def test_fanout_join_spreads_matches_of_one_row_across_partitions(spark, as_if_large):
    lookup = spark.range(0, 6400, 1, 64).selectExpr(
        "if(id % 2 = 0, 0, id) AS id", "1 AS n"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        assert (
            max_partition_fraction(fanout_join(spark.range(6400), lookup, ["id"])) < 0.2
        )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_lookup_join_spreads_duplicate_hot_key_rows_across_partitions(
    spark, as_if_large, hot_key
):
    df = spark.range(0, 6400, 1, 64).selectExpr(f"if(id % 2 = 0, {hot_key}, id) AS k")
    lookup = (
        spark.range(6400).groupBy(F.col("id").alias("k")).agg(F.count("*").alias("n"))
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        assert (
            max_partition_fraction(
                join_on(df, lookup, ["k"], "left").where("nvl(n, 1) > 0")
            )
            > 0.5
        )
        assert (
            max_partition_fraction(
                lookup_join(df, lookup, ["k"]).where("nvl(n, 1) > 0")
            )
            < 0.2
        )


def test_hot_keys_are_detected_in_single_pass(spark, as_if_large):
    # With four partitions, a key is hot if it has more than 50 of these 400 rows.
    df = spark.range(400).selectExpr(
        "CASE WHEN id < 51 THEN 1 WHEN id < 101 THEN 2 WHEN id >= 200 THEN id END AS k"
    )
    with patch.object(
        type(df), "collect", autospec=True, side_effect=type(df).collect
    ) as collect_spy:
        joined_df = lookup_join(df, spark.range(3).toDF("k"), ["k"], "left_anti")
    (hot_keys_df,) = collect_spy.call_args.args
    executed_plan = get_physical_plan(hot_keys_df).split("Initial Plan")[0]
    assert executed_plan.count("Range (") == 1 and "ReusedExchange" not in executed_plan
    plan = get_physical_plan(joined_df)
    key_hashes = values(df.select("k", F.xxhash64("k")).distinct())
    salted_hashes = re.search(r" IN \(([-\d,]+)\)", plan)[1].split(",")
    assert [key for key, key_hash in key_hashes if str(key_hash) in salted_hashes] == [
        None,
        1,
    ]
    assert joined_df.count() == 299


def test_fits_broadcast_requires_known_small_size(spark):
    assert fits_broadcast(spark.range(10))
    assert not fits_broadcast(spark.range(10**10))
    assert not fits_broadcast(spark.createDataFrame([(1,)], "size_unknown int"))


def test_lookup_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        lookup_join(spark.range(1), spark.range(1), ["id"], "full")


@pytest.mark.parametrize("group", [["g"], []])
def test_block_window_matches_native_window(spark, as_if_large, group):
    df = spark.range(400).selectExpr(
        "array(NULL, 1, 1, id % 30)[id % 4] AS g",
        "id AS at",
        "nullif(hash(id) % 3, 0) AS v",
    )
    window, v = BlockWindow(group, ["at"]), F.col("v")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        blocks = window.split(df)
    assert max(size for _, size in values(blocks.groupBy("_block").count())) < 60

    outside_gap = ~F.col("at").between(100, 300)
    actual = window.with_previous(blocks.where(outside_gap), "previous", "v")
    actual = window.with_next(actual, "next", "v")
    actual = window.with_maxima_before(window.with_sums_before(actual, total=v), peak=v)

    native_window = Window.partitionBy(*group).orderBy("at")
    preceding_window = native_window.rowsBetween(Window.unboundedPreceding, -1)
    expected = {
        "previous": F.lag(v).over(native_window),
        "next": F.lead(v).over(native_window),
        "total": F.coalesce(F.sum(v).over(preceding_window), F.lit(0)),
        "peak": F.max(v).over(preceding_window),
    }
    assert_same_rows(actual.drop("_block"), df.where(outside_gap).withColumns(expected))


def test_subtotals_match_native_cube(spark):
    dimensions = ["a", "b", "c"]
    df = spark.range(500).selectExpr(
        *(f"nullif(pmod(hash(id, '{name}'), 3), 0) AS {name}" for name in dimensions),
        "array(NULL, 1, id div 7)[id % 3] AS customer",
        "id AS amount",
    )
    expected = df.cube(*dimensions).agg(
        F.grouping_id().alias("omitted_mask"),
        F.count_distinct("customer").alias("distinct_count"),
        F.sum("amount").alias("amount"),
    )
    actual = compute_subtotals(
        df, dimensions, cube_grouping_sets(dimensions), ["amount"], "customer"
    )
    assert_same_rows(actual.select(*expected.columns), expected)


DAYS = [date(2023, 1, 1) + timedelta(days=n) for n in range(14)]


@pytest.fixture
def ranges():
    rng = random.Random(3)
    amounts = [None, Decimal(0), Decimal(1)]
    return [
        (f"sku {sku:02}", *rng.choices(DAYS, k=2), *rng.choices(amounts, k=2))
        for sku in range(30)
        for _ in range(sku)
    ]


def brute_force_date_runs(ranges, aggregate):
    """Aggregate the ranges covering each day per SKU and merge consecutive days with equal values."""
    runs = []
    for sku, rows in groupby(ranges, key=lambda row: row[0]):
        valid_ranges = [row for row in rows if row[1] <= row[2]]
        span = [
            d
            for d in DAYS
            if any(r[1] <= d for r in valid_ranges)
            and any(d <= r[2] for r in valid_ranges)
        ]
        value_by_day = {
            day: aggregate([r for r in valid_ranges if r[1] <= day <= r[2]])
            for day in span
        }
        for value, days in groupby(span, key=value_by_day.get):
            days = list(days)
            if value is not None:
                runs.append((sku, days[0], days[-1], *value))
    return runs


def test_coverage_depths_match_brute_force(spark, ranges):
    expected = brute_force_date_runs(ranges, lambda rows: (len(rows),))
    assert (
        values(compute_coverage_depths(create_table_df(spark, DATED_TERMS, ranges)))
        == expected
    )


@pytest.mark.parametrize("ties", [TERM_COLUMNS, [END, *TERM_COLUMNS]])
def test_effective_terms_match_brute_force(spark, ranges, ties):
    tiebreak_indices = [SCHEMAS[DATED_TERMS].names.index(name) for name in ties]

    def get_priority(row):
        return row[1], [(row[n] is not None, row[n]) for n in tiebreak_indices]

    expected = brute_force_date_runs(
        ranges, lambda rows: max(rows, key=get_priority)[3:] if rows else None
    )
    assert (
        values(
            resolve_effective_terms(create_table_df(spark, DATED_TERMS, ranges), ties)
        )
        == expected
    )


@pytest.mark.parametrize(
    "last_day, n_runs", [("2900000", 30_000), ("60000 - id", 59_999)]
)
def test_sku_with_many_ranges_avoids_range_join(spark, last_day, n_runs):
    terms = spark.range(30_000).selectExpr(
        "'hot' AS sku",
        "date_from_unix_date(int(id)) AS sub_start_date",
        f"date_from_unix_date(int({last_day})) AS sub_end_date",
        "0.1 AS commission_rate",
        "id AS subsidy_amount",
    )
    runs = resolve_effective_terms(terms, TERM_COLUMNS)
    days = terms.selectExpr(
        "sku", "sub_start_date AS item_created_at_dt", "subsidy_amount AS due"
    )
    matched_df = join_days_to_runs(days, runs)
    assert "Join" not in get_physical_plan(matched_df)
    assert (runs.count(), matched_df.where("due = subsidy_amount").count()) == (
        n_runs,
        30_000,
    )
