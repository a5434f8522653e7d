"""Rates of and reasons for sales lost to cancellations, rejections and returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cubewright.functions.aggregates import sum_amount, zero_if_null, safe_divide
from cubewright.functions.labels import first_label, first_non_null_label
from cubewright.milestones import CANCELED, FIRST_DELIVERED, REJECTED, RETURNED
from cubewright.operators.joins import lookup_join
from cubewright.operators.lookups import with_category
from cubewright.operators.ordering import BlockWindow
from cubewright.sources.warehouse import Source, open_warehouse

# An item's outcome is the first entry with a non-null date. Delivery takes precedence over
# rejection, because a rejection after delivery is a refused return.
OUTCOMES = {
    "returned": RETURNED,
    "kept": FIRST_DELIVERED,
    "rejected": REJECTED,
    "canceled": CANCELED,
}

# Prefix of the `_dt`, `_reason` and `_sub_reason` columns for each loss type.
LOSS_STATUS_PREFIXES = {
    "returned": "last_return_status",
    "rejected": "last_rej_status",
    "canceled": "last_can_status",
}

# Price bands with their exclusive upper bounds, plus the open-ended top band.
PRICE_BANDS = {"low": 500, "mid": 5000}
TOP_BAND = "high"


def payment_outcome_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute outcome counts and closed-item loss rate by payment method, price band and deposit."""
    warehouse = open_warehouse(spark, source)
    band_conditions = {
        name: zero_if_null("price") < limit for name, limit in PRICE_BANDS.items()
    }
    outcome = F.col("outcome")
    counts = (
        F.count_if(outcome == name).alias(f"{name}_items")
        for name in ("kept", *LOSS_STATUS_PREFIXES, "open")
    )
    is_lost = outcome.isin(*LOSS_STATUS_PREFIXES)
    return (
        warehouse.items.withColumn(
            "outcome", first_non_null_label(OUTCOMES, otherwise="open")
        )
        .groupBy(
            "payment_method",
            first_label(band_conditions, TOP_BAND).alias("price_band"),
            (zero_if_null("deposit") > 0).alias("has_deposit"),
        )
        .agg(
            *counts,
            safe_divide(F.count_if(is_lost), F.count_if(outcome != "open")).alias(
                "loss_rate"
            ),
            sum_amount("price", is_lost).alias("lost_value"),
        )
    )


def _normalise_reason(col_name: str) -> Column:
    return F.when(F.trim(col_name) != "", F.lower(F.trim(col_name))).otherwise(
        "unknown"
    )


def loss_reason_pareto(spark: SparkSession, source: Source) -> DataFrame:
    """Rank loss reasons per category and loss type, each with its most frequent sub-reason.

    Reasons are free text, so they are trimmed and lowercased, and their cardinality is not assumed
    to be low.
    """
    warehouse = open_warehouse(spark, source)
    loss_structs = (
        F.struct(
            F.lit(loss_type).alias("loss_type"),
            *(
                F.col(f"{prefix}_{field}").alias(field)
                for field in ("dt", "reason", "sub_reason")
            ),
        )
        for loss_type, prefix in LOSS_STATUS_PREFIXES.items()
    )
    losses_df = (
        warehouse.items.select("product_key", "price", F.inline(F.array(*loss_structs)))
        .where(F.col("dt").isNotNull())
        .withColumns(
            {name: _normalise_reason(name) for name in ("reason", "sub_reason")}
        )
    )
    group_cols = ["commercial_cat", "loss_type"]
    reasons_df = (
        with_category(losses_df, warehouse)
        .groupBy(*group_cols, "reason", "sub_reason")
        .agg(F.count("*").alias("losses"), F.sum("price").alias("value"))
        .groupBy(*group_cols, "reason")
        .agg(
            F.sum("losses").alias("item_count"),
            sum_amount("value").alias("lost_value"),
            F.min(F.struct(-F.col("losses"), "sub_reason"))["sub_reason"].alias(
                "top_sub_reason"
            ),
        )
    )

    item_count = F.col("item_count")
    rank_window = BlockWindow(group_cols, order=["negated_count", "reason"])
    blocks_df = rank_window.split(reasons_df.withColumn("negated_count", -item_count))
    ranked_df = rank_window.with_sums_before(
        blocks_df, ranks=F.lit(1), losses=item_count
    )
    totals_df = blocks_df.groupBy(*group_cols).agg(F.sum(item_count).alias("total"))
    return lookup_join(
        ranked_df, totals_df, group_cols, nulls_match=True, skew_of=blocks_df
    ).select(
        *reasons_df.columns,
        (F.col("ranks") + 1).cast("int").alias("reason_rank"),
        safe_divide(F.col("losses") + item_count, "total").alias("cumulative_share"),
    )
