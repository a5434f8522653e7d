"""The sales cube as a single lazy plan, plus each of its steps as a standalone query."""

from cubewright.plans.adhoc import sql_over_frames
from cubewright.plans.cube import sales_cube
from cubewright.plans.durations import (
    lead_times_exc_holiday,
    lead_times_exc_weekend,
    milestone_ageing,
)
from cubewright.plans.requests import run_request_resolution
from cubewright.plans.steps import (
    cube_projection,
    effective_terms_match,
    item_classification,
    join_effective_terms,
    join_legacy_terms,
    join_product,
    join_retail_employees,
    join_retail_items,
    join_retail_stores,
    money_defaults,
    nis_flag,
    operating_date,
    order_channel,
    order_platform,
    refresh_stamp,
    seller_sla,
    shipping_module,
    table_scan,
    updated_since_date,
    updated_since_yesterday,
)

__all__ = [
    "cube_projection",
    "effective_terms_match",
    "item_classification",
    "join_effective_terms",
    "join_legacy_terms",
    "join_product",
    "join_retail_employees",
    "join_retail_items",
    "join_retail_stores",
    "lead_times_exc_holiday",
    "lead_times_exc_weekend",
    "milestone_ageing",
    "money_defaults",
    "nis_flag",
    "operating_date",
    "order_channel",
    "order_platform",
    "refresh_stamp",
    "run_request_resolution",
    "sales_cube",
    "seller_sla",
    "shipping_module",
    "sql_over_frames",
    "table_scan",
    "updated_since_date",
    "updated_since_yesterday",
]
