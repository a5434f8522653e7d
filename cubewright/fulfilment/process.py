"""Fulfilment process reports: conversion funnel, path variants and agent workload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cubewright import milestones
from cubewright.functions.aggregates import safe_divide
from cubewright.functions.dates import hours_between, seconds_between, week_start
from cubewright.functions.rules import order_platform
from cubewright.scratch import materialise
from cubewright.sources.warehouse import Source, open_warehouse

FUNNEL_STEPS = {
    "created": milestones.CREATED,
    "confirmed": milestones.CONFIRMED,
    "in_progress": milestones.IN_PROGRESS,
    "ready_to_ship": milestones.READY_TO_SHIP,
    "shipped": milestones.SHIPPED,
    "delivered": milestones.FIRST_DELIVERED,
}

# Timestamp column for each event in an item's path, in tie-breaking order.
PATH_EVENTS = {
    "created": "item_created_at_ts",
    "confirmed": "last_confirm_status_time",
    "in_progress": "last_inprogress_time",
    "ready_to_ship": "last_ready_to_ship_time",
    "at_dc": "first_at_dc_time",
    "shipped": "last_shipped_time",
    "delivered": "first_del_status_time",
    "rejected": "last_rej_status_time",
    "canceled": "last_can_status_time",
    "being_returned": "last_being_returned_time",
    "returned": "last_return_status_time",
}

# The milestones whose `_time` and `_agent` columns record an action.
ACTIONS = """
    last_confirm_status last_inprogress last_ready_to_ship first_at_dc last_shipped last_del_status
    last_rej_status last_can_status last_being_returned last_return_status
""".split()


def fulfilment_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the order-to-delivery conversion funnel by creation week and platform.

    An item with a date for a later step also counts towards earlier steps, even if a scan is
    missing.
    """
    warehouse = open_warehouse(spark, source)
    date_cols = list(FUNNEL_STEPS.values())
    step_counts = F.array(
        *(F.count(F.coalesce(*date_cols[i:])) for i in range(len(date_cols)))
    )
    cohorts_df = (
        warehouse.items.where(F.col(milestones.CREATED).isNotNull())
        .groupBy(
            week_start(milestones.CREATED).alias("creation_week"),
            order_platform().alias("platform"),
        )
        .agg(step_counts.alias("reached"))
    )
    step = F.col("step")
    return cohorts_df.select(
        "*", F.posexplode("reached").alias("step", "reached_items")
    ).select(
        "creation_week",
        "platform",
        (step + 1).alias("step_no"),
        F.get(F.lit(list(FUNNEL_STEPS)), step).alias("step_name"),
        "reached_items",
        safe_divide("reached_items", F.get("reached", step - 1)).alias("conversion"),
    )


def fulfilment_path_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the frequency and mean duration in hours of each distinct milestone sequence."""
    warehouse = open_warehouse(spark, source)
    events = F.array(
        *(
            F.struct(
                F.col(time_col).alias("time"),
                F.lit(i).alias("tie"),
                F.lit(name).alias("name"),
            )
            for i, (name, time_col) in enumerate(PATH_EVENTS.items())
        )
    )
    time_cols = list(PATH_EVENTS.values())
    # Events with null timestamps sort first and are sliced off.
    null_count = sum(F.isnull(time_col).cast("int") for time_col in time_cols)
    path = F.slice(F.sort_array(events)["name"], null_count + 1, len(time_cols))
    variants_df = (
        warehouse.items.dropna(how="all", subset=time_cols)
        .groupBy(F.array_join(path, ">").alias("variant"))
        .agg(
            F.count("*").alias("item_count"),
            F.avg(hours_between(F.least(*time_cols), F.greatest(*time_cols))).alias(
                "mean_hours"
            ),
        )
    )
    variants_df = materialise(variants_df, "path-variants")
    share = safe_divide("item_count", variants_df.agg(F.sum("item_count")).scalar())
    return variants_df.select(
        "variant", "item_count", share.alias("item_share"), "mean_hours"
    )


def _explode_actions(items_df: DataFrame) -> DataFrame:
    """Return one row per action. `first_on_item` flags one action per agent, item and day."""
    agent_days = (
        F.expr(f"struct({name}_agent agent, date({name}_time) work_dt)")
        for name in ACTIONS
    )
    action_times = F.array(*(f"{name}_time" for name in ACTIONS))
    agent_day = F.get("shifts", "position")
    return (
        items_df.select(
            F.array(*agent_days).alias("shifts"), action_times.alias("times")
        )
        .select("shifts", F.posexplode("times").alias("position", "time"))
        .where(F.col("time").isNotNull() & (agent_day["agent"] != ""))
        .select(
            agent_day["agent"].alias("agent"),
            agent_day["work_dt"].alias("work_dt"),
            "time",
            (F.array_position("shifts", agent_day) == F.col("position") + 1).alias(
                "first_on_item"
            ),
        )
    )


def agent_daily_workload(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each agent's daily action and item counts, active time range and longest pause.

    Actions are pre-aggregated into one-second buckets before sorting. Pauses are floored to whole
    seconds, so the result is still exact, and even an automated agent has at most 86,400 rows to
    sort per day.
    """
    actions_df = _explode_actions(open_warehouse(spark, source).items)
    action_time = F.col("time")
    second_of_day = F.floor(
        seconds_between(F.col("work_dt").cast("timestamp_ntz"), action_time)
    )
    per_second_df = actions_df.groupBy(
        "agent", "work_dt", second_of_day.alias("second")
    ).agg(
        F.count("*").alias("actions"),
        F.count_if("first_on_item").alias("items"),
        F.min(action_time).alias("first"),
        F.max(action_time).alias("last"),
    )
    previous_time = F.lag("last").over(
        Window.partitionBy("agent", "work_dt").orderBy("second")
    )
    pause = F.floor(seconds_between(F.coalesce(previous_time, "first"), "first")).cast(
        "long"
    )
    return (
        per_second_df.withColumn("pause", pause)
        .groupBy("agent", "work_dt")
        .agg(
            F.sum("actions").alias("action_count"),
            F.sum("items").alias("item_count"),
            F.min("first").alias("first_action_ts"),
            F.max("last").alias("last_action_ts"),
            F.when(F.sum("actions") > 1, F.max("pause")).alias("longest_pause_seconds"),
        )
    )
