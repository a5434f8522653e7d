"""The sales cube: a wide, unaggregated row per order item state, with labels and measures."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cubewright.functions import rules
from cubewright.functions.aggregates import zero_if_null
from cubewright.functions.dates import timestamp_ntz_literal
from cubewright.operators.items import filter_updated_between
from cubewright.operators.lookups import join_all_lookups
from cubewright.plans.durations import duration_expressions, project
from cubewright.plans.layout import CUBE_COLUMNS, RENAMED_COLUMNS
from cubewright.schemas import CUBE_LOOKUPS
from cubewright.sources.warehouse import Source, Warehouse, open_warehouse
from cubewright.windows import BACKFILL_WINDOW, RunWindow


def apply_business_rules(
    df: DataFrame, policy: rules.MarketPolicy, refresh_time: datetime
) -> DataFrame:
    """Apply the business rules to fact rows already joined to the store lookup.

    All rules are evaluated in a single projection, so each reads the input `mobile_order` flag
    rather than the label that overwrites it.
    """
    return df.withColumns(
        {
            **{amount: zero_if_null(amount) for amount in rules.DEFAULTED_AMOUNTS},
            "operating_dt": rules.operating_date(),
            "order_channel": rules.order_channel(),
            "seller_sla": rules.seller_sla(policy),
            "shipping_by_module": rules.shipping_module(policy),
            "NIS_Value": rules.net_sale_flag(),
            "mobile_order": rules.order_platform(),
            "last_refresh_time": timestamp_ntz_literal(refresh_time),
        }
    )


def build_cube(
    facts: DataFrame,
    warehouse: Warehouse,
    window: RunWindow,
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Build the cube from the `facts` updated within `window`, using the lookups in `warehouse`.

    The grain is one row per fact row and combination of lookup matches, so `sales_item_key` is not
    unique; `quality.join_fanout_audit` reports where the joins fan out. See `lookup_join` for
    `skew_of`.
    """
    warehouse.open_all(facts.sparkSession, CUBE_LOOKUPS)
    updated_facts = filter_updated_between(facts, window.since, window.until)
    joined = join_all_lookups(updated_facts, warehouse, skew_of)
    classified = apply_business_rules(joined, warehouse.policy, window.clock)
    durations = duration_expressions(warehouse.calendar, window.as_of)
    return project(classified, CUBE_COLUMNS, {**RENAMED_COLUMNS, **durations})


def sales_cube(
    spark: SparkSession, source: Source, window: RunWindow = BACKFILL_WINDOW
) -> DataFrame:
    """Build the 166-column cube of recently updated order items without writing it."""
    warehouse = open_warehouse(spark, source)
    return build_cube(warehouse.facts, warehouse, window)
