"""Seller segmentation by k-means clustering on performance metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubewright.functions.aggregates import safe_divide
from cubewright.milestones import BEING_RETURNED, CANCELED, CONFIRMED, READY_TO_SHIP
from cubewright.scratch import materialise
from cubewright.sources.warehouse import Source, open_warehouse

# Sellers with fewer items are excluded because their rates are too noisy.
MIN_ITEMS = 20

# Preparation is slow if it takes more than this many calendar days from confirmation.
SLOW_DAYS = 7

# k-means converges to a local optimum, so keep the lowest-cost model of several initialisations.
KMEANS_STARTS = 4


def cluster(df: DataFrame, measures: Sequence[str], segments: int) -> DataFrame:
    """Run k-means on the standardised `measures` and add each row's cluster as `segment`."""
    stats = df.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in measures)
    ).first()
    standardised = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(measures, stats)
        if stddev
    ]
    if not standardised:
        return df.withColumn("segment", F.lit(0))
    points = df.withColumn("features", array_to_vector(F.array(*standardised)))
    models = (
        KMeans(
            k=segments, seed=seed, maxIter=100, tol=1e-3, predictionCol="segment"
        ).fit(points)
        for seed in range(KMEANS_STARTS)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("features")


def seller_segments(
    spark: SparkSession, source: Source, segments: int = 4
) -> DataFrame:
    """Cluster sellers by their cancellation, return and slow-preparation rates."""
    warehouse = open_warehouse(spark, source)
    events = {
        "cancel_rate": F.col(CANCELED).isNotNull(),
        "return_rate": F.col(BEING_RETURNED).isNotNull(),
        "slow_rate": F.datediff(READY_TO_SHIP, CONFIRMED) > SLOW_DAYS,
    }
    item_count = F.count("*")
    rates = (
        safe_divide(F.count_if(flag), item_count).alias(name)
        for name, flag in events.items()
    )
    sellers = (
        warehouse.items.groupBy("seller_key")
        .agg(item_count.alias("items"), *rates)
        .where(F.col("seller_key").isNotNull() & (F.col("items") >= MIN_ITEMS))
        .drop("items")
    )
    # Sort so that the seeded initialisations, and therefore the segments, are deterministic.
    return cluster(
        materialise(sellers.sort("seller_key"), "sellers"), list(events), segments
    )
