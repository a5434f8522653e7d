"""Commercial reports. Each counts an order item once, in its latest state."""

from cubewright.sales.assortment import (
    sku_abc_classes,
    sku_price_periods,
    top_skus_per_category,
)
from cubewright.sales.channels import channel_sales_growth, store_employee_ranking
from cubewright.sales.promotions import (
    coupon_performance,
    promotion_rule_usage,
    shipping_fee_waivers,
)
from cubewright.sales.revenue import (
    net_sales_daily,
    order_rollup,
    sales_category_rollup,
    sales_dimension_cube,
)
from cubewright.sales.sellers import seller_commission_settlement, seller_rolling_sales

__all__ = [
    "channel_sales_growth",
    "coupon_performance",
    "net_sales_daily",
    "order_rollup",
    "promotion_rule_usage",
    "sales_category_rollup",
    "sales_dimension_cube",
    "seller_commission_settlement",
    "seller_rolling_sales",
    "shipping_fee_waivers",
    "sku_abc_classes",
    "sku_price_periods",
    "store_employee_ranking",
    "top_skus_per_category",
]
