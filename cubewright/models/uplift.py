"""Coupon uplift estimation by stratified matching of treated and control orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cubewright.functions import rules
from cubewright.functions.aggregates import sum_amount, safe_divide
from cubewright.functions.dates import month_start
from cubewright.milestones import CREATED
from cubewright.operators.joins import lookup_join
from cubewright.operators.lookups import with_category
from cubewright.schemas import ITEM_KEY
from cubewright.scratch import materialise
from cubewright.sources.warehouse import Source, Warehouse, open_warehouse

# Covariates used to match orders. Each one subdivides the strata defined by those before it.
COVARIATES = ["commercial_cat", "month", "payment_method", "platform", "region_name"]

# Shrinkage strength: a stratum's parent is weighted as this many additional control orders.
PARENT_PRIOR_ORDERS = 1

# Outcome metrics: the order's value before discounts, and whether all of its items were sold.
OUTCOMES = ["value", "completion"]

_RULE = "coupon_rule_key"
_SUMS = [*OUTCOMES, *(f"{name}_squares" for name in OUTCOMES)]
_POOLED = ["depth", *_SUMS]


def _aggregate_cells(warehouse: Warehouse) -> DataFrame:
    """Aggregate order outcomes by coupon rule and covariates. A null rule means no coupon."""
    items = (
        with_category(warehouse.items, warehouse)
        .where(F.col("order_key").isNotNull())
        .withColumns(
            {"month": month_start(CREATED), "platform": rules.order_platform()}
        )
    )
    # Use the first item's covariates, as it was chosen before a coupon could add to the basket.
    orders = items.groupBy("order_key").agg(
        F.min_by(
            F.array(*(F.col(c).cast("string") for c in COVARIATES)), ITEM_KEY
        ).alias("traits"),
        sum_amount("price").cast("double").alias("value"),
        F.min(rules.net_sale_flag()).cast("double").alias("completion"),
    )
    coupons = items.select("order_key", _RULE).dropna().distinct()
    return (
        orders.join(coupons, "order_key", "left")
        .groupBy(_RULE, "traits")
        .agg(
            F.count("*").alias("orders"),
            *(F.sum(name).alias(name) for name in OUTCOMES),
            *(F.sum(F.col(name) ** 2).alias(f"{name}_squares") for name in OUTCOMES),
        )
    )


def _strata() -> Column:
    """Explode a cell into its strata: every prefix of its covariates, including the empty one."""
    prefixes = (F.slice("traits", 1, length) for length in range(len(COVARIATES) + 1))
    return F.explode(F.array(*prefixes))


def _estimate_controls(cells: DataFrame) -> DataFrame:
    """Compute the count and `_POOLED` estimates of control (coupon-free) orders per stratum."""
    order_count = F.sum("orders")
    means = ((F.sum(name) / order_count).alias(name) for name in _SUMS)
    depth = F.size("stratum").cast("double").alias("depth")
    return (
        cells.where(F.isnull(_RULE))
        .withColumn("stratum", _strata())
        .groupBy("stratum")
        .agg(
            F.struct(depth, *means, order_count.cast("double").alias("orders")).alias(
                "control"
            )
        )
    )


def _pool_with_parent(parent: Column, own: Column) -> Column:
    """Shrink control estimates towards the parent's. `orders` becomes the effective sample size."""
    weight = own["orders"] / (own["orders"] + PARENT_PRIOR_ORDERS)
    pooled = (
        (weight * own[name] + (1 - weight) * parent[name]).alias(name)
        for name in _POOLED
    )
    # The parent includes the stratum's own orders, so their errors are correlated.
    effective_size = 1 / (
        weight**2 / own["orders"] + (1 - weight**2) / parent["orders"]
    )
    return F.struct(*pooled, effective_size.alias("orders"))


def _uplift_columns(name: str) -> list[Column]:
    """Aggregate an outcome's mean, matched mean, uplift and standard error over a rule's strata."""
    orders = F.col("orders")
    n = F.sum("orders")
    control = F.col(f"control.{name}")
    sum_diff = F.sum(F.col(name) - orders * control)
    sum_sq_diff = F.sum(
        F.col(f"{name}_squares") - 2 * control * F.col(name) + orders * control**2
    )
    treated_variance = safe_divide((sum_sq_diff - sum_diff**2 / n) / n, n - 1)
    stratum_variance = F.col(f"control.{name}_squares") - control**2
    control_variance = (
        F.sum(orders**2 * stratum_variance / F.col("control.orders")) / n**2
    )
    return [
        (F.sum(name) / n).alias(f"mean_{name}"),
        (F.sum(orders * control) / n).alias(f"comparable_{name}"),
        (sum_diff / n).alias(f"{name}_uplift"),
        F.sqrt(F.abs(treated_variance + control_variance)).alias(
            f"{name}_uplift_error"
        ),
    ]


def coupon_uplift_estimate(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each coupon rule's uplift in order value and completion, with standard errors.

    Each order that used the rule is compared with control (coupon-free) orders of the same
    category, month, payment method, platform and region. The fewer controls a stratum has, the more
    its mean is shrunk towards the parent stratum, which drops the last covariate, and so on up to
    the global mean. Every control therefore contributes, and uplifts are null only if there are no
    controls at all. The estimate is observational: it adjusts for these covariates, but not for
    other confounders that lead a customer to look for a coupon.
    """
    cells = materialise(_aggregate_cells(open_warehouse(spark, source)), "order-cells")
    sum_cols = ["orders", *_SUMS]
    treated = cells.where(F.col(_RULE).isNotNull()).withColumn("stratum", _strata())
    coarse_to_fine = F.sort_array(F.collect_list("control"))
    pooled = F.aggregate(
        F.slice(coarse_to_fine, 2, len(COVARIATES)),
        F.get(coarse_to_fine, 0),
        _pool_with_parent,
    )
    strata = (
        lookup_join(treated, _estimate_controls(cells), ["stratum"])
        .groupBy(_RULE, "traits", *sum_cols)
        .agg(
            pooled.alias("control"),
            F.max_by("stratum", "control.depth").alias("finest"),
        )
        .groupBy(_RULE, "finest")
        .agg(
            F.first("control").alias("control"), *(F.sum(c).alias(c) for c in sum_cols)
        )
    )
    mean_match_depth = safe_divide(
        F.sum(F.col("orders") * F.col("control.depth")), F.sum("orders")
    )
    return strata.groupBy(_RULE).agg(
        F.sum("orders").alias("coupon_orders"),
        mean_match_depth.alias("mean_traits_matched"),
        *(column for name in OUTCOMES for column in _uplift_columns(name)),
    )
