"""Data quality checks for the fact table."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cubewright.functions.labels import all_labels, first_label
from cubewright.functions.rules import is_sold
from cubewright.identifiers import quote_identifier
from cubewright.jobs.workspace import Workspace
from cubewright.milestones import CREATED, DELIVERED
from cubewright.operators.items import get_latest_items, filter_updated_between
from cubewright.operators.joins import lookup_join
from cubewright.schemas import FACTS, ITEM_KEY, UPDATED_AT, UPDATED_ON
from cubewright.scratch import materialise
from cubewright.sources.warehouse import Source, open_warehouse
from cubewright.windows import BACKFILL_WINDOW

# Item milestones in their expected chronological order.
EXPECTED_MILESTONE_ORDER = """
    item_created_at_dt last_placed_dt last_confirm_status_dt last_inprogress_dt
    last_ready_to_ship_dt first_at_dc_dt last_at_dc_dt last_shipped_dt first_del_status_dt
    last_del_status_dt last_being_returned_dt last_return_status_dt
""".split()


def quarantine_reasons() -> Column:
    """Return a fact row's failed checks as a comma-separated string, empty for a valid row."""

    def any_null(*columns: str) -> Column:
        return reduce(lambda a, b: a | b, map(F.isnull, columns))

    status = F.col("status")
    mobile_flag = F.col("mobile_order")
    return all_labels(
        {
            "missing_key": any_null("order_key", "product_key", "seller_key", "sku"),
            "missing_date": any_null(CREATED, UPDATED_ON),
            "updated_before_created": F.col(UPDATED_ON) < F.col(CREATED),
            "negative_price": F.col("price") < 0,
            "bad_mobile_flag": mobile_flag.isNull() | ~mobile_flag.isin(0, 1),
            "bad_status": status.isNull() | (status == "") | (status != F.trim(status)),
            "sold_without_delivery": is_sold() & F.isnull(DELIVERED),
        }
    )


def facts_quarantine(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Split facts into accepted and quarantine tables, and return quarantined keys with reasons.

    Each input row is written in full to exactly one table. A missing or mistyped column fails
    schema validation before either table is written.
    """
    facts = open_warehouse(spark, source).strict_table(FACTS)
    with_reasons = facts.withColumn("reasons", quarantine_reasons())
    workspace = Workspace(spark, output)
    accepted = workspace.table("accepted_facts")
    quarantine = workspace.table("quarantined_facts")
    accepted.replace(with_reasons.where(F.col("reasons") == "").drop("reasons"))
    quarantine.replace(with_reasons.where(F.col("reasons") != ""))
    return quarantine.read().select(ITEM_KEY, UPDATED_AT, "reasons")


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null, exact distinct and empty string counts and max string length per column.

    Columns of the same type are unpivoted and counted together, so values keep their type and each
    column is read once. Duplicate values are partially aggregated before the shuffle.
    """
    columns_by_type: dict[str, list[str]] = {}
    for name, dtype in df.dtypes:
        columns_by_type.setdefault(dtype, []).append(name)
    positions = {name: position for position, name in enumerate(df.columns)}

    def count_values(dtype: str) -> DataFrame:
        stack_args = ", ".join(
            f"{positions[name]}, {quote_identifier(name)}"
            for name in columns_by_type[dtype]
        )
        return (
            df.selectExpr(
                f"stack({len(columns_by_type[dtype])}, {stack_args}) AS (position, value)"
            )
            .groupBy("position", "value")
            .count()
            .select(
                "position",
                "count",
                F.isnull("value").alias("is_null"),
                (F.length("value") if dtype == "string" else F.lit(None)).alias(
                    "length"
                ),
            )
        )

    # Add a zero-count row per column so that an empty table still produces a profile.
    zero_counts = df.sparkSession.range(len(positions), numPartitions=1).select(
        F.col("id").cast("int").alias("position"), F.lit(0).alias("count")
    )
    value_counts = reduce(DataFrame.unionByName, map(count_values, columns_by_type))
    is_string = F.col("position").isin(
        [positions[name] for name in columns_by_type.get("string", [])]
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("position")
        .agg(
            F.get(F.lit(df.columns), "position").alias("column_name"),
            F.sum("count").alias("row_count"),
            count_rows_where(F.col("is_null")).alias("null_count"),
            F.count_if(~F.col("is_null")).alias("distinct_count"),
            F.when(is_string, count_rows_where(F.col("length") == 0)).alias(
                "empty_count"
            ),
            F.max("length").cast("int").alias("max_length"),
        )
        .drop("position")
    )


def facts_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile all fact columns: null, distinct and empty string counts, and max string length."""
    return profile_columns(open_warehouse(spark, source).facts)


def milestone_order_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find item milestones dated before a preceding milestone, which cause negative lead times."""
    warehouse = open_warehouse(spark, source)
    milestones = (
        F.struct(
            F.lit(name).alias("milestone"),
            F.col(name).alias("milestone_dt"),
            F.greatest(*EXPECTED_MILESTONE_ORDER[: position + 1]).alias(
                "expected_from_dt"
            ),
        )
        for position, name in enumerate(EXPECTED_MILESTONE_ORDER[1:], start=1)
    )
    return (
        warehouse.items.select(ITEM_KEY, F.inline(F.array(*milestones)))
        .withColumn("days_early", F.datediff("expected_from_dt", "milestone_dt"))
        .where(F.col("days_early") > 0)
    )


def item_change_feed(
    spark: SparkSession, source: Source, since: date = BACKFILL_WINDOW.since
) -> DataFrame:
    """Return the change type and changed columns for each item updated on or after `since`.

    Compares each item's latest record on or after `since` with its latest record before that date.
    Both are identified from the key and update time columns alone, so full rows are shuffled only
    for items that have both records.
    """
    facts = open_warehouse(spark, source).facts
    sides = {
        "old": filter_updated_between(facts, None, since - timedelta(days=1)),
        "new": filter_updated_between(facts, since),
    }
    old_timestamps, new_timestamps = (
        df.groupBy(ITEM_KEY).agg(F.max(UPDATED_AT).alias(f"{side}_updated_ts"))
        for side, df in sides.items()
    )
    existing_items = old_timestamps.withColumn("known", F.lit(True))
    updated_items = materialise(
        new_timestamps.join(existing_items, ITEM_KEY, "left"), "changed-items"
    )

    matched_keys = materialise(
        updated_items.where("known").select(ITEM_KEY), "known-items"
    )
    old, new = (
        get_latest_items(lookup_join(df, matched_keys, [ITEM_KEY], "left_semi")).alias(
            side
        )
        for side, df in sides.items()
    )
    compare_columns = sorted(set(facts.columns) - {ITEM_KEY, UPDATED_ON, UPDATED_AT})
    diff_exprs = (
        F.expr(f"if(old.{name} <=> new.{name}, NULL, '{name}')")
        for name in compare_columns
    )
    changes = new.join(old, ITEM_KEY).select(
        ITEM_KEY, F.concat_ws(",", *diff_exprs).alias("changed_columns")
    )
    changed_columns = F.col("changed_columns")
    change_type = first_label(
        {"insert": changed_columns.isNull(), "unchanged": changed_columns == ""},
        "update",
    )
    return updated_items.join(changes, ITEM_KEY, "left").select(
        ITEM_KEY,
        change_type.alias("change_type"),
        "old_updated_ts",
        "new_updated_ts",
        changed_columns,
    )
