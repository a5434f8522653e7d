"""The sales cube schema: column names, order and types."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql.types import DoubleType, StructField, StructType

from cubewright import schemas
from cubewright.functions.rules import DEFAULTED_AMOUNTS
from cubewright.plans.durations import DOUBLE_TYPE_DURATION_COLUMN, DURATION_COLUMNS

# The 166 columns of the published cube, in the order that downstream consumers expect.
CUBE_COLUMNS = """
    sales_item_key order_key creation_date item_updated_at_ts item_updated_at_dt operating_dt
    last_confirm_status_dt order_channel customer_sla seller_sla region_name last_status price sku
    url_key seller_id seller_name shipping_fees original_shipping_fees shipping_by_module
    shipping_by status commercial_cat commercial_subcat commercial_sub_subcat last_status_dt
    last_actual_status_dt last_actual_dc_status_dt last_dc_status last_dc_status_not_blank
    last_status_not_blank payment_method seller_commission NIS_Value discount_amount
    sales_item_rules_applied coupon_rule_key coupon_code coupon_rule_name coupon_type
    coupon_rule_discount_amount coupon_rule_action last_deliver_date last_reject_date
    last_return_status_dt last_cancel_date last_ready_to_ship_dt last_being_returned_dt
    last_at_dc_dt first_at_dc_dt last_being_fixed_dt last_refunded_dt last_shipped_dt
    last_inprogress_dt last_being_exchanged_dt last_dc_canceled_dt last_dc_returned_to_seller_dt
    last_dc_scheduled_dt last_dc_returned_dt last_c_delivered_dt last_dc_received_dt
    last_dc_intransit_dt last_dc_rejected_dt last_placed_dt confirmation_to_date inprogress_to_date
    rts_to_date first_at_dc_to_date last_at_dc_to_date creation_to_date places_to_confirmed
    confirmed_to_inprogress inprogress_to_rts rts_to_delivered rts_to_atdc placed_to_delivered
    confirmed_to_delivered atdc_to_delivered inprogress_to_delivered atdc_to_dccanceled_wk
    atdc_to_dcreturned_wk atdc_to_dcscheduled_wk atdc_to_delivered_wk atdc_to_rejection_wk
    atdc_to_returned_wk beingreturn_to_dcreturned_wk beingreturn_to_returned_wk creation_to_atdc_wk
    creation_to_canceled_wk creation_to_confirmed_wk creation_to_dcreturned_wk
    creation_to_delivered_wk creation_to_rejection_wk creation_to_returned_wk
    dccancled_to_dcreturntoseller_wk dcrejected_to_dcreturntoseller_wk
    dcreturned_to_dcreturntoseller_wk inprogress_to_readytoship_wk inprogress_to_delivered_wk
    readytoship_to_atdc_wk readytoship_to_delivered_wk rejected_to_dcrejected_wk
    returned_to_dcreturned_wk atdc_to_today_wk beingreturned_to_returntoseller_wk
    confirmed_to_inprogess_wk confirmed_to_today_wk creation_to_today_wk product_key mobile_order
    store_name owner_name last_refresh_time deposit creation_to_confirmed rts_to_shipped
    shipped_to_deliver creation_to_deliver creation_to_reject beingreturned_to_returned
    creation_to_cancel confirmed_to_cancel last_status_reason last_status_sub_reason
    last_can_status_reason last_can_status_sub_reason last_rej_status_reason
    last_rej_status_sub_reason last_return_status_reason last_return_status_sub_reason
    address_region address_city rts_to_today_wk commercial_material shipping_value item_value
    is_shipping_inclusive parent_item_key creation_time last_status_time last_status_agent
    last_deliver_time last_deliver_agent last_cancel_time last_cancel_agent last_reject_time
    last_reject_agent last_return_status_time last_return_status_agent last_confirm_status_time
    last_confirm_status_agent last_ready_to_ship_time last_ready_to_ship_agent
    last_being_returned_time last_being_returned_agent first_at_dc_time first_at_dc_agent
    last_shipped_time last_shipped_agent last_inprogress_time last_inprogress_agent creation_date_dt
    cod_fees first_deliver_date first_deliver_time first_deliver_agent
""".split()

# Cube column -> source column, for columns that are only renamed.
RENAMED_COLUMNS = {
    "creation_date": "item_created_at_dt",
    "customer_sla": "sla_max_days",
    "seller_id": "seller_key",
    "seller_name": "seller_name_eg",
    "commercial_subcat": "commercial_sub_cat",
    "commercial_sub_subcat": "commercial_sub_sub_cat",
    "last_deliver_date": "last_del_status_dt",
    "last_reject_date": "last_rej_status_dt",
    "last_cancel_date": "last_can_status_dt",
    "creation_time": "item_created_at_ts",
    "last_deliver_time": "last_del_status_time",
    "last_deliver_agent": "last_del_status_agent",
    "last_cancel_time": "last_can_status_time",
    "last_cancel_agent": "last_can_status_agent",
    "last_reject_time": "last_rej_status_time",
    "last_reject_agent": "last_rej_status_agent",
    "creation_date_dt": "item_created_at_dt",
    "first_deliver_date": "first_del_status_dt",
    "first_deliver_time": "first_del_status_time",
    "first_deliver_agent": "first_del_status_agent",
}

# Data types of the cube columns derived by business rules.
DERIVED_COLUMN_TYPES = {
    "operating_dt": schemas.DATE,
    "order_channel": schemas.TEXT,
    "seller_sla": schemas.INT,
    "price": schemas.MONEY,
    "shipping_fees": schemas.MONEY,
    "original_shipping_fees": schemas.MONEY,
    "shipping_by_module": schemas.TEXT,
    "NIS_Value": schemas.INT,
    "mobile_order": schemas.TEXT,
    "last_refresh_time": schemas.TIME,
}

# Cube columns whose values are passed through from the input unchanged.
COPIED_COLUMNS = [
    name
    for name in CUBE_COLUMNS
    if name not in DERIVED_COLUMN_TYPES and name not in DURATION_COLUMNS
]

# A representative subset of columns for spot-checking a job's output.
DIGEST_COLUMNS = """
    sales_item_key item_updated_at_ts item_updated_at_dt status order_channel commercial_cat price
    NIS_Value creation_to_deliver creation_to_date last_refresh_time
""".split()


def build_cube_schema(get_schema: Callable[[str], StructType]) -> StructType:
    """Build the cube schema from the input table schemas. Pass-through columns keep their types."""
    input_types = {
        field.name: field.dataType
        for table in (schemas.STORES, schemas.PRODUCTS, schemas.FACTS)
        for field in get_schema(table)
    }
    source_columns = {
        name: RENAMED_COLUMNS.get(name, name)
        for name in (*COPIED_COLUMNS, *DEFAULTED_AMOUNTS)
    }
    if missing := sorted(set(source_columns.values()) - set(input_types)):
        raise schemas.SchemaMismatchError(
            f"the cube's inputs lack {', '.join(missing)}"
        )
    output_types = {
        **DERIVED_COLUMN_TYPES,
        **{name: input_types[source] for name, source in source_columns.items()},
        **dict.fromkeys(DURATION_COLUMNS, schemas.INT),
        DOUBLE_TYPE_DURATION_COLUMN: DoubleType(),
    }
    return StructType([StructField(name, output_types[name]) for name in CUBE_COLUMNS])


CUBE_SCHEMA = build_cube_schema(schemas.SCHEMAS.get)
