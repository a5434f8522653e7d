"""Names and declared schemas of the input tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cubewright.identifiers import quote_identifier

FACTS = "sales_order_item_accum_facts"
APP_ITEMS = "retail_app_order_items"
EMPLOYEES = "retail_app_employees"
STORES = "retail_app_stores"
PRODUCTS = "product"
LEGACY_TERMS = "comm_sub_old"
DATED_TERMS = "comm_sub"
HOLIDAYS = "holidays"
RUN_REQUESTS = "run_requests"

CUBE_LOOKUPS = (
    APP_ITEMS,
    EMPLOYEES,
    STORES,
    PRODUCTS,
    LEGACY_TERMS,
    DATED_TERMS,
    HOLIDAYS,
)
CUBE_INPUTS = (FACTS, *CUBE_LOOKUPS)

# A fact row is a snapshot of one order item at its update time. Rows with the same item key and
# update timestamp are duplicates.
ITEM_KEY = "sales_item_key"
UPDATED_AT = "item_updated_at_ts"
UPDATED_ON = "item_updated_at_dt"

KEY = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
RATE = DecimalType(5, 4)
MONEY = DecimalType(12, 2)
MONEY_TOTAL = DecimalType(22, 2)


class SchemaMismatchError(ValueError):
    """Raised when a required column is missing, is ambiguous or has the wrong type."""


def _build_schema(*groups: tuple[DataType, str]) -> StructType:
    return StructType(
        [StructField(name, dtype) for dtype, names in groups for name in names.split()]
    )


# Statuses that have reason and sub-reason columns.
_STATUSES_WITH_REASON = (
    "last_status last_can_status last_rej_status last_return_status".split()
)

# Milestones that have timestamp and agent columns in addition to a date column.
_TIMESTAMPED_MILESTONES = """
    last_status last_del_status last_can_status last_rej_status last_return_status
    last_confirm_status last_ready_to_ship last_being_returned first_at_dc last_shipped
    last_inprogress first_del_status
""".split()

_MILESTONE_DATES = """
    last_placed_dt last_confirm_status_dt last_inprogress_dt last_ready_to_ship_dt first_at_dc_dt
    last_at_dc_dt last_dc_received_dt last_dc_scheduled_dt last_shipped_dt last_dc_intransit_dt
    first_del_status_dt last_del_status_dt last_c_delivered_dt last_rej_status_dt
    last_dc_rejected_dt last_can_status_dt last_dc_canceled_dt last_being_returned_dt
    last_being_fixed_dt last_being_exchanged_dt last_return_status_dt last_dc_returned_dt
    last_dc_returned_to_seller_dt last_refunded_dt last_status_dt last_actual_status_dt
    last_actual_dc_status_dt
"""

SCHEMAS: dict[str, StructType] = {
    FACTS: _build_schema(
        (KEY, "sales_item_key order_key parent_item_key product_key seller_key"),
        (TEXT, "sku url_key"),
        (DATE, "item_created_at_dt"),
        (TIME, "item_created_at_ts"),
        (DATE, "item_updated_at_dt"),
        (TIME, "item_updated_at_ts"),
        (TEXT, "status"),
        (INT, "mobile_order sla_max_days"),
        (TEXT, "shipping_by"),
        (
            MONEY,
            "price shipping_fees original_shipping_fees seller_commission discount_amount",
        ),
        (MONEY, "deposit cod_fees shipping_value item_value"),
        (INT, "is_shipping_inclusive"),
        (KEY, "coupon_rule_key"),
        (MONEY, "coupon_rule_discount_amount"),
        (
            TEXT,
            "seller_name_eg owner_name region_name address_region address_city payment_method",
        ),
        (TEXT, "sales_item_rules_applied"),
        (TEXT, "coupon_code coupon_rule_name coupon_type coupon_rule_action"),
        (
            TEXT,
            "last_status last_status_not_blank last_dc_status last_dc_status_not_blank",
        ),
        *(
            (TEXT, f"{status}_reason {status}_sub_reason")
            for status in _STATUSES_WITH_REASON
        ),
        (DATE, _MILESTONE_DATES),
        *(
            column
            for milestone in _TIMESTAMPED_MILESTONES
            for column in ((TIME, f"{milestone}_time"), (TEXT, f"{milestone}_agent"))
        ),
    ),
    APP_ITEMS: _build_schema((KEY, "item_key client_key")),
    EMPLOYEES: _build_schema((KEY, "client_key store_key")),
    STORES: _build_schema((KEY, "store_key"), (TEXT, "store_name")),
    PRODUCTS: _build_schema(
        (KEY, "product_key"),
        (
            TEXT,
            "commercial_cat commercial_sub_cat commercial_sub_sub_cat commercial_material",
        ),
    ),
    LEGACY_TERMS: _build_schema(
        (KEY, "id"), (RATE, "commission_rate"), (MONEY, "subsidy_amount")
    ),
    DATED_TERMS: _build_schema(
        (TEXT, "sku"),
        (DATE, "sub_start_date sub_end_date"),
        (RATE, "commission_rate"),
        (MONEY, "subsidy_amount"),
    ),
    HOLIDAYS: _build_schema((DATE, "holiday_date"), (TEXT, "holiday_name")),
    RUN_REQUESTS: _build_schema(
        (KEY, "run_id"),
        (TIME, "started_at"),
        (
            TEXT,
            "workflow_name workflow_run_id workflow_from workflow_to running_from running_to",
        ),
    ),
}


def require_exact_types(df: DataFrame, schema: StructType, label: str) -> DataFrame:
    """Validate that `df` has every column of `schema` with its exact type, and return `df`."""
    actual_types = dict(df.dtypes)
    errors = []
    for field in schema:
        actual = actual_types.get(field.name)
        expected = field.dataType.simpleString()
        if actual != expected:
            errors.append(
                f"{field.name} is {f'{actual}, not {expected}' if actual else 'missing'}"
            )
    _raise_on_mismatch(label, errors)
    return df


def select_schema_columns(df: DataFrame, schema: StructType, label: str) -> DataFrame:
    """Select the `schema` columns present in `df`, using the declared names without casting.

    Names match case-insensitively, and all numeric types are compatible. Any other type mismatch
    raises `SchemaMismatchError`. A missing column fails only the queries that reference it.
    """
    pairs = _match_fields(df, schema, label)
    _raise_on_mismatch(
        label,
        (
            f"{field.name} is {source.dataType.simpleString()}, not {field.dataType.simpleString()}"
            for field, source in pairs
            if _get_type_family(source.dataType) != _get_type_family(field.dataType)
        ),
    )
    if df.columns == [field.name for field, _ in pairs]:
        return df
    return df.selectExpr(
        *(f"{quote_identifier(source.name)} AS {field.name}" for field, source in pairs)
    )


def conform_to_schema(df: DataFrame, schema: StructType, label: str) -> DataFrame:
    """Rename, reorder and cast the columns of `df` to `schema`, matching names case-insensitively.

    All missing columns are reported in one `SchemaMismatchError` before any data is read. A lossy
    cast fails the job at execution time; values are never rounded, truncated or set to null.
    """
    if df.dtypes == [(field.name, field.dataType.simpleString()) for field in schema]:
        return df
    pairs = _match_fields(df, schema, label)
    found = {field.name for field, _ in pairs}
    _raise_on_mismatch(
        label, (f"{name} is missing" for name in schema.names if name not in found)
    )
    return df.selectExpr(
        *(
            f"{_lossless_cast_sql(source, field.dataType)} AS {quote_identifier(field.name)}"
            for field, source in pairs
        )
    )


def _match_fields(
    df: DataFrame, schema: StructType, label: str
) -> list[tuple[StructField, StructField]]:
    """Return (declared field, source field) pairs, matched by case-insensitive name."""
    names = [name.lower() for name in df.columns]
    _raise_on_mismatch(
        label, (f"{n} is ambiguous" for n in schema.names if names.count(n.lower()) > 1)
    )
    by_name = dict(zip(names, df.schema))
    return [
        (field, by_name[field.name.lower()])
        for field in schema
        if field.name.lower() in by_name
    ]


def _get_type_family(data_type: DataType) -> type:
    return NumericType if isinstance(data_type, NumericType) else type(data_type)


def _lossless_cast_sql(field: StructField, data_type: DataType) -> str:
    """Build a SQL cast that raises an error if a round-trip cast changes the value."""
    column = quote_identifier(field.name)
    source_type = field.dataType.simpleString()
    target_type = data_type.simpleString()
    if source_type == target_type:
        return column
    cast = f"try_cast({column} AS {target_type})"
    message = f"a value of {field.name} does not fit {target_type}"
    return f"if(try_cast({cast} AS {source_type}) <=> {column}, {cast}, raise_error({message!r}))"


def _raise_on_mismatch(label: str, errors: Iterable[str]) -> None:
    if message := "; ".join(errors):
        raise SchemaMismatchError(f"{label}: {message}")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer reduces to an empty relation, so it runs no tasks."""
    return spark.createDataFrame([], schema).where("false")
