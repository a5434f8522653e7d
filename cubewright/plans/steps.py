"""Individual cube transformations, exposed for tracing column lineage and for standalone reuse.

Each step preserves all fact rows, identified by item key and update timestamp, and reads only
the tables and columns it needs.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cubewright.functions import rules
from cubewright.functions.aggregates import zero_if_null
from cubewright.functions.dates import timestamp_ntz_literal
from cubewright.milestones import CREATED
from cubewright.operators import lookups
from cubewright.operators.items import filter_updated_between
from cubewright.plans.cube import apply_business_rules
from cubewright.plans.durations import project
from cubewright.plans.layout import (
    DERIVED_COLUMN_TYPES,
    COPIED_COLUMNS,
    RENAMED_COLUMNS,
)
from cubewright.schemas import CUBE_INPUTS, ITEM_KEY, UPDATED_AT
from cubewright.sources.warehouse import Source, open_warehouse
from cubewright.windows import BACKFILL_WINDOW, DEFAULT_CLOCK, RunWindow

_LEGACY_TERMS_COLUMNS = ["legacy_rate", "legacy_subsidy"]
_DATED_TERMS_COLUMNS = [
    "sub_start_date",
    "sub_end_date",
    "commission_rate",
    "subsidy_amount",
]


def _select_with_fact_keys(df: DataFrame, *columns: Column | str) -> DataFrame:
    return df.select(ITEM_KEY, UPDATED_AT, *columns)


def table_scan(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row count and number of recognised columns for each cube input table."""
    warehouse = open_warehouse(spark, source)
    warehouse.open_all(spark, CUBE_INPUTS)
    table_stats = (
        warehouse.table(name).agg(
            F.lit(name).alias("table_name"),
            F.lit(len(warehouse.table(name).columns)).alias("column_count"),
            F.count("*").alias("row_count"),
        )
        for name in CUBE_INPUTS
    )
    return reduce(DataFrame.unionByName, table_stats)


def updated_since_date(
    spark: SparkSession, source: Source, window: RunWindow = BACKFILL_WINDOW
) -> DataFrame:
    """Return full fact rows updated in the run window. The as-of date is not an upper bound."""
    return filter_updated_between(
        open_warehouse(spark, source).facts, window.since, window.until
    )


def updated_since_yesterday(
    spark: SparkSession, source: Source, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return full fact rows updated yesterday or later, as selected by the daily run."""
    return updated_since_date(spark, source, RunWindow.daily(clock))


def join_retail_items(spark: SparkSession, source: Source) -> DataFrame:
    """Join each fact row to all in-store app accounts linked to its item."""
    warehouse = open_warehouse(spark, source)
    return lookups.join_app_items(
        _select_with_fact_keys(warehouse.facts), warehouse.app_items
    )


def join_retail_employees(spark: SparkSession, source: Source) -> DataFrame:
    """Join each fact row to its app accounts and their employees' store keys."""
    warehouse = open_warehouse(spark, source)
    return lookups.join_employees(
        join_retail_items(spark, warehouse), warehouse.employees
    )


def join_retail_stores(spark: SparkSession, source: Source) -> DataFrame:
    """Join each fact row to all of its store paths (app account, employee, store)."""
    warehouse = open_warehouse(spark, source)
    return lookups.join_store_path(_select_with_fact_keys(warehouse.facts), warehouse)


def join_product(spark: SparkSession, source: Source) -> DataFrame:
    """Join each fact row to all listings of its product in the commercial hierarchy."""
    warehouse = open_warehouse(spark, source)
    return lookups.join_products(
        _select_with_fact_keys(warehouse.facts, "product_key"), warehouse.products
    )


def join_legacy_terms(spark: SparkSession, source: Source) -> DataFrame:
    """Join each fact row to all legacy terms for its item."""
    warehouse = open_warehouse(spark, source)
    return lookups.join_legacy_terms(
        _select_with_fact_keys(warehouse.facts), warehouse.legacy_terms
    )


def join_effective_terms(spark: SparkSession, source: Source) -> DataFrame:
    """Join each fact row to all terms for its SKU that were effective on the order date."""
    warehouse = open_warehouse(spark, source)
    facts = _select_with_fact_keys(warehouse.facts, "sku", CREATED)
    return lookups.join_dated_terms(facts, warehouse.dated_terms)


def effective_terms_match(spark: SparkSession, source: Source) -> DataFrame:
    """Join each fact row to every applicable combination of item-level and SKU-level terms."""
    warehouse = open_warehouse(spark, source)
    with_dated_terms = join_effective_terms(spark, warehouse)
    joined = lookups.join_legacy_terms(
        with_dated_terms, warehouse.legacy_terms, skew_of=warehouse.facts
    )
    return _select_with_fact_keys(
        joined, "sku", CREATED, *_LEGACY_TERMS_COLUMNS, *_DATED_TERMS_COLUMNS
    )


def cube_projection(spark: SparkSession, source: Source) -> DataFrame:
    """Select the 103 pass-through cube columns for each fact row and lookup match."""
    warehouse = open_warehouse(spark, source)
    return project(
        lookups.join_all_lookups(warehouse.facts, warehouse),
        COPIED_COLUMNS,
        RENAMED_COLUMNS,
    )


def item_classification(
    spark: SparkSession, source: Source, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Apply all cube business rules to each fact row and store path."""
    warehouse = open_warehouse(spark, source)
    with_stores = lookups.join_store_path(warehouse.facts, warehouse)
    return _select_with_fact_keys(
        apply_business_rules(with_stores, warehouse.policy, clock),
        *DERIVED_COLUMN_TYPES,
    )


def money_defaults(spark: SparkSession, source: Source) -> DataFrame:
    """Return each fact row's price and shipping fees, replacing nulls with 0."""
    amounts = (zero_if_null(amount).alias(amount) for amount in rules.DEFAULTED_AMOUNTS)
    return _select_with_fact_keys(open_warehouse(spark, source).facts, *amounts)


def operating_date(spark: SparkSession, source: Source) -> DataFrame:
    """Return each fact row's operating (booking) date and the status that determines it."""
    facts = open_warehouse(spark, source).facts
    return _select_with_fact_keys(
        facts, "status", rules.operating_date().alias("operating_dt")
    )


def order_channel(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sales channel per fact row and store path: app, website or an in-store variant."""
    return _select_with_fact_keys(item_classification(spark, source), "order_channel")


def seller_sla(spark: SparkSession, source: Source) -> DataFrame:
    """Return each fact row's customer and seller SLAs in working days."""
    warehouse = open_warehouse(spark, source)
    return _select_with_fact_keys(
        warehouse.facts,
        F.col("sla_max_days").alias("customer_sla"),
        rules.seller_sla(warehouse.policy).alias("seller_sla"),
    )


def shipping_module(spark: SparkSession, source: Source) -> DataFrame:
    """Return each fact row's shipping model and the seller and shipper that determine it."""
    warehouse = open_warehouse(spark, source)
    shipping_model = rules.shipping_module(warehouse.policy)
    return _select_with_fact_keys(
        warehouse.facts, "seller_key", "shipping_by", shipping_model
    )


def nis_flag(spark: SparkSession, source: Source) -> DataFrame:
    """Return each fact row's net sale flag and the status that determines it."""
    facts = open_warehouse(spark, source).facts
    return _select_with_fact_keys(
        facts, "status", rules.net_sale_flag().alias("NIS_Value")
    )


def order_platform(spark: SparkSession, source: Source) -> DataFrame:
    """Map each fact row's mobile flag to the App or Website label used in the cube."""
    facts = open_warehouse(spark, source).facts
    return _select_with_fact_keys(facts, rules.order_platform().alias("mobile_order"))


def refresh_stamp(
    spark: SparkSession, source: Source, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return the run timestamp, at second precision, as each fact row's refresh time."""
    facts = open_warehouse(spark, source).facts
    return _select_with_fact_keys(
        facts, timestamp_ntz_literal(clock).alias("last_refresh_time")
    )
