"""Lookup joins that enrich order items with their store, product and commercial terms.

The warehouse does not enforce unique keys, so the `join_*` functions are plain left joins:
unmatched rows are kept, and rows with multiple matches fan out. See `lookup_join` for `skew_of`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cubewright.identifiers import quote_identifier
from cubewright.milestones import CREATED
from cubewright.operators.joins import (
    LookupKeyFilter,
    Lookup,
    fanout_join,
    fanout_joins,
    fits_broadcast,
    join_on,
    lookup_join,
    worth_trimming,
)
from cubewright.operators.terms import END, EFFECTIVE_DATE_RANGE, START
from cubewright.schemas import APP_ITEMS, ITEM_KEY
from cubewright.sources.warehouse import Warehouse

# Fact columns used in the lookup join conditions.
_MATCH_COLUMNS = [ITEM_KEY, "product_key", "sku", CREATED]


def join_app_items(rows: DataFrame, app_items: DataFrame) -> DataFrame:
    """Add `client_key`, the in-store app account that placed the item."""
    return fanout_join(
        rows, app_items.withColumnRenamed("item_key", ITEM_KEY), [ITEM_KEY]
    )


def join_employees(rows: DataFrame, employees: DataFrame) -> DataFrame:
    """Add `store_key`, the store of the employee who owns `client_key`."""
    return join_on(rows, employees, ["client_key"], "left")


def join_stores(rows: DataFrame, stores: DataFrame) -> DataFrame:
    """Add `store_name` and an `in_store` flag that distinguishes a null name from no match."""
    return join_on(
        rows, stores.withColumn("in_store", F.lit(True)), ["store_key"], "left"
    )


def join_store_path(rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Join each item to its store through the app account and the account's employee."""
    with_account = join_app_items(rows, warehouse.app_items)
    return join_stores(
        join_employees(with_account, warehouse.employees), warehouse.stores
    )


def store_paths(warehouse: Warehouse) -> DataFrame:
    """Left join every in-store app record to its matching employees and their stores."""
    return join_stores(
        join_employees(warehouse.app_items, warehouse.employees), warehouse.stores
    )


def join_products(
    rows: DataFrame, products: DataFrame, skew_of: DataFrame | None = None
) -> DataFrame:
    """Add the three levels of the commercial hierarchy and the material."""
    return fanout_join(rows, products, ["product_key"], skew_of=skew_of)


def join_legacy_terms(
    rows: DataFrame, terms: DataFrame, skew_of: DataFrame | None = None
) -> DataFrame:
    """Add `legacy_rate` and `legacy_subsidy` from the legacy per-item terms."""
    renames = {
        "id": ITEM_KEY,
        "commission_rate": "legacy_rate",
        "subsidy_amount": "legacy_subsidy",
    }
    return fanout_join(
        rows, terms.withColumnsRenamed(renames), [ITEM_KEY], skew_of=skew_of
    )


def join_dated_terms(
    rows: DataFrame, terms: DataFrame, skew_of: DataFrame | None = None
) -> DataFrame:
    """Join all of the SKU's terms whose inclusive date range contains the creation date."""
    return fanout_join(
        rows, terms, ["sku"], where=EFFECTIVE_DATE_RANGE, skew_of=skew_of
    )


def join_all_lookups(
    facts: DataFrame, warehouse: Warehouse, skew_of: DataFrame | None = None
) -> DataFrame:
    """Add the store and product columns in one lazy plan. The terms joins only fan out rows.

    Lookups within the broadcast threshold do not shuffle the facts, and all but the smallest are
    pre-filtered to the keys in `facts`. Above the threshold, the store path is pre-joined on the
    lookup side, and the two lookups keyed by item share one shuffle.
    """
    # Each join copies wide rows field by field, but copies a struct as a single block.
    payload_sql = ", ".join(
        quote_identifier(name) for name in facts.columns if name not in _MATCH_COLUMNS
    )
    packed = facts.selectExpr(*_MATCH_COLUMNS, f"struct({payload_sql}) AS _packed")
    key_filter = LookupKeyFilter(facts, [ITEM_KEY, "product_key", "sku"])
    item_accounts = warehouse.app_items.withColumnRenamed("item_key", ITEM_KEY)
    legacy_terms = warehouse.legacy_terms.select(F.col("id").alias(ITEM_KEY))
    dated_terms = warehouse.dated_terms.select("sku", START, END)
    # Only duplicate or overlapping terms matter: zero matches and one match both yield one row.
    if fits_broadcast(item_accounts) or any(
        map(worth_trimming, (dated_terms, warehouse.products))
    ):
        legacy_terms = key_filter.trim(
            legacy_terms, ITEM_KEY, then=_find_duplicate_items
        )
    elif worth_trimming(legacy_terms):
        # Pre-filtering only this lookup is not worth a fact scan. After rebalancing by item key,
        # it is broadcast if it is small at runtime, and otherwise shares the store path's shuffle.
        legacy_terms = _find_duplicate_items(legacy_terms).hint("rebalance", ITEM_KEY)
    lookups = [
        Lookup(legacy_terms, [ITEM_KEY]),
        Lookup(
            key_filter.trim(dated_terms, "sku", then=_find_overlapping_ranges),
            ["sku"],
            EFFECTIVE_DATE_RANGE,
        ),
        Lookup(
            key_filter.trim(warehouse.products, "product_key", then=_sort_by_values),
            ["product_key"],
        ),
    ]
    if fits_broadcast(item_accounts):
        # Join the three small tables one by one: Spark cannot tell that their join is also small.
        app_items = key_filter.trim(
            item_accounts, ITEM_KEY, _sort_by_values
        ).withColumnRenamed(ITEM_KEY, "item_key")
        packed = join_store_path(packed, warehouse.with_tables({APP_ITEMS: app_items}))
    else:
        paths = store_paths(warehouse).withColumnRenamed("item_key", ITEM_KEY)
        lookups.insert(0, Lookup(paths, [ITEM_KEY], like=item_accounts))
    joined = fanout_joins(packed, lookups, facts if skew_of is None else skew_of)
    return joined.select("*", "_packed.*").drop("_packed")


def _sort_by_values(lookup: DataFrame) -> DataFrame:
    """Sort within partitions so that rows differing only in their join key are adjacent.

    Broadcast data is collected in small compressed blocks, so repeated values only compress well
    when they are close together.
    """
    sort_columns = sorted(lookup.columns, key=lambda name: name in _MATCH_COLUMNS)
    # Spark eliminates a sort that feeds a join directly, but keeps one that feeds a generator.
    return lookup.sortWithinPartitions(*sort_columns).select(
        F.inline(F.array(F.struct("*")))
    )


def _find_duplicate_items(rows: DataFrame) -> DataFrame:
    rows_per_key = F.count("*").over(Window.partitionBy(ITEM_KEY))
    return rows.withColumn("_copies", rows_per_key).where("_copies > 1").drop("_copies")


def _find_overlapping_ranges(terms: DataFrame) -> DataFrame:
    """Return the rows whose date range overlaps another range for the same SKU."""
    sku_window = Window.partitionBy("sku").orderBy(START, END)
    max_previous_end = F.max(END).over(
        sku_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps = (max_previous_end >= F.col(START)) | (
        F.lead(START).over(sku_window) <= F.col(END)
    )
    valid_ranges = terms.where(F.col(START) <= F.col(END))
    return (
        valid_ranges.withColumn("_overlaps", overlaps)
        .where("_overlaps")
        .drop("_overlaps")
    )


def with_category(items: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add one `commercial_cat` to each item, taking the minimum if its product has several."""
    categories = warehouse.products.groupBy("product_key").agg(
        F.min("commercial_cat").alias("commercial_cat")
    )
    return lookup_join(items, categories, ["product_key"], skew_of=warehouse.facts)
