"""Approximate delivery-time quantiles from mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubewright.functions.dates import hours_between
from cubewright.sources.warehouse import Source, open_warehouse

QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}

# The relative rank error is at most 1 / ACCURACY.
ACCURACY = 1000


def approx_delivery_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate p50, p90 and p99 hours from order to first delivery, per seller and overall.

    Each task computes a partial aggregate, so a seller's raw values are never shuffled to one task.
    """
    warehouse = open_warehouse(spark, source)
    hours = hours_between("item_created_at_ts", "first_del_status_time")
    estimates = F.percentile_approx("hours", list(QUANTILES.values()), ACCURACY)
    rollup_df = (
        warehouse.items.withColumn("hours", hours)
        .where(F.col("hours") >= 0)
        .rollup("seller_key")
        .agg(
            F.when(F.grouping("seller_key") == 1, "all")
            .otherwise("seller")
            .alias("scope_name"),
            F.count("*").alias("item_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
    return rollup_df.select("scope_name", "seller_key", "item_count", *QUANTILES)
