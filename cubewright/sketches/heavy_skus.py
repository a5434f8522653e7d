"""Heavy-hitter detection without counting every distinct value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubewright.sources.warehouse import Source, open_warehouse

NUM_COUNTERS = 2**16


def find_heavy_hitters(df: DataFrame, column: str, inverse_support: int) -> DataFrame:
    """Return the values in at least `1 / inverse_support` of non-null rows, with `count` and `total`.

    The first pass counts rows in a fixed number of hash buckets. A heavy hitter's bucket must also
    meet the threshold, and at most `inverse_support` buckets can, so they are collected to the
    driver. The second pass counts only the values that hash to those buckets.
    """
    non_null_df = df.where(F.col(column).isNotNull())
    bucket = F.pmod(F.xxhash64(column), NUM_COUNTERS)
    is_heavy = F.col("count") * inverse_support >= F.col("total")
    heavy_buckets = (
        non_null_df.groupBy(bucket.alias("counter"))
        .count()
        .withColumn("total", non_null_df.agg(F.count("*")).scalar())
        .where(is_heavy)
        .collect()
    )
    total = heavy_buckets[0].total if heavy_buckets else 0
    return (
        non_null_df.where(bucket.isin([row.counter for row in heavy_buckets]))
        .groupBy(column)
        .count()
        .withColumn("total", F.lit(total).cast("long"))
        .where(is_heavy)
    )


def approx_heavy_skus(
    spark: SparkSession, source: Source, inverse_support: int = 500
) -> DataFrame:
    """Return the SKUs in at least `1 / inverse_support` of fact rows (0.2% by default).

    These are the best sellers and the source of join skew.
    """
    heavy_hitters = find_heavy_hitters(
        open_warehouse(spark, source).facts, "sku", inverse_support
    )
    return heavy_hitters.toDF("sku", "row_estimate", "total_rows")
