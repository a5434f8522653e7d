"""Fan-out and referential integrity checks for the cube's six joins."""

from __future__ import annotations

from functools import reduce
from math import prod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubewright import schemas
from cubewright.functions.aggregates import zero_if_null
from cubewright.milestones import CREATED
from cubewright.operators.joins import lookup_join
from cubewright.operators.lookups import store_paths
from cubewright.operators.terms import (
    END,
    START,
    compute_coverage_depths,
    join_days_to_runs,
)
from cubewright.schemas import ITEM_KEY, MONEY_TOTAL
from cubewright.sources.warehouse import Source, open_warehouse

# Link name: (source table, source column, target table, target column).
FOREIGN_KEYS = {
    "fact_product": (schemas.FACTS, "product_key", schemas.PRODUCTS, "product_key"),
    "retail_fact": (schemas.APP_ITEMS, "item_key", schemas.FACTS, ITEM_KEY),
    "retail_employee": (
        schemas.APP_ITEMS,
        "client_key",
        schemas.EMPLOYEES,
        "client_key",
    ),
    "employee_store": (schemas.EMPLOYEES, "store_key", schemas.STORES, "store_key"),
    "legacy_fact": (schemas.LEGACY_TERMS, "id", schemas.FACTS, ITEM_KEY),
    "terms_fact": (schemas.DATED_TERMS, "sku", schemas.FACTS, "sku"),
}


def _count_rows_by_key(
    df: DataFrame, key_column: str, key_alias: str, count_alias: str
) -> DataFrame:
    return df.groupBy(F.col(key_column).alias(key_alias)).agg(
        F.count("*").alias(count_alias)
    )


def join_fanout_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find items duplicated in the cube, with the fan-out per lookup and the overcounted price.

    Each lookup is pre-aggregated to a count per key, so the duplicate rows are never materialised.
    """
    warehouse = open_warehouse(spark, source)
    path_counts = _count_rows_by_key(
        store_paths(warehouse), "item_key", ITEM_KEY, "store_paths"
    )
    legacy_counts = _count_rows_by_key(
        warehouse.legacy_terms, "id", ITEM_KEY, "legacy_rows"
    )
    product_counts = _count_rows_by_key(
        warehouse.products, "product_key", "product_key", "product_rows"
    )
    term_counts = compute_coverage_depths(warehouse.dated_terms).withColumnRenamed(
        "depth", "terms_rows"
    )
    items = warehouse.items.join(path_counts, ITEM_KEY, "left").join(
        legacy_counts, ITEM_KEY, "left"
    )
    items = lookup_join(items, product_counts, ["product_key"], skew_of=warehouse.facts)
    daily_term_counts = join_days_to_runs(
        warehouse.facts.select("sku", CREATED).distinct(), term_counts
    )
    items = lookup_join(
        items, daily_term_counts, ["sku", CREATED], skew_of=warehouse.facts
    )

    fanout_columns = ["store_paths", "product_rows", "legacy_rows", "terms_rows"]
    excess_price = zero_if_null("price") * (F.col("cube_rows") - 1)
    return (
        items.withColumns({name: F.greatest(name, F.lit(1)) for name in fanout_columns})
        .withColumn("cube_rows", prod(map(F.col, fanout_columns)))
        .where(F.col("cube_rows") > 1)
        .select(
            ITEM_KEY,
            *fanout_columns,
            "cube_rows",
            excess_price.cast(MONEY_TOTAL).alias("excess_price"),
        )
    )


def lookup_orphan_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find the orphaned values of each foreign key, with their source row counts."""
    warehouse = open_warehouse(spark, source)

    def find_orphan_keys(link_name: str) -> DataFrame:
        source_table, source_column, target_table, target_column = FOREIGN_KEYS[
            link_name
        ]
        key_counts = _count_rows_by_key(
            warehouse.table(source_table), source_column, "key", "source_rows"
        )
        target_keys = (
            warehouse.table(target_table)
            .select(F.col(target_column).alias("key"))
            .distinct()
        )
        # Use a left join so the aggregation runs first. Spark would push an anti join below the
        # aggregation and shuffle all of a skewed key's rows unaggregated.
        joined = key_counts.join(
            target_keys.withColumn("found", F.lit(True)), "key", "left"
        )
        return joined.where(F.isnull("found")).select(
            F.lit(link_name).alias("link_name"),
            F.col("key").cast("string").alias("key_value"),
            "source_rows",
        )

    return reduce(DataFrame.unionByName, map(find_orphan_keys, FOREIGN_KEYS))


def terms_coverage_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find gaps and overlaps in each SKU's dated terms, and count the fact rows ordered in each."""
    warehouse = open_warehouse(spark, source)
    coverage_issues = compute_coverage_depths(warehouse.dated_terms).where(
        F.col("depth") != 1
    )
    daily_counts = warehouse.facts.groupBy("sku", CREATED).count()
    return (
        coverage_issues.unionByName(
            join_days_to_runs(daily_counts, coverage_issues), allowMissingColumns=True
        )
        .groupBy(
            "sku", F.col(START).alias("from_dt"), F.col(END).alias("to_dt"), "depth"
        )
        .agg(
            F.when(F.col("depth") == 0, "gap").otherwise("overlap").alias("problem"),
            zero_if_null(F.sum("count")).alias("fact_rows"),
        )
    )
