"""Batch validation of a table of run requests before any run starts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cubewright import windows
from cubewright.functions.aggregates import zero_if_null
from cubewright.schemas import RUN_REQUESTS, UPDATED_ON
from cubewright.sources.warehouse import Source, open_warehouse


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _parse_explicit_date(text: Column) -> Column:
    iso_text = F.regexp_replace(text, windows.EXPLICIT_DATE_PATTERN, "$3-$2-$1")
    parsed_date = F.when(
        _is_full_match(text, windows.EXPLICIT_DATE_PATTERN), iso_text
    ).try_cast("date")
    return F.when(F.year(parsed_date) >= windows.MIN_DATE.year, parsed_date)


def _parse_relative_date(text: Column, today: Column) -> Column:
    days_back = zero_if_null(
        F.regexp_extract(text, windows.RELATIVE_DATE_PATTERN, 1).try_cast("int")
    )
    return F.when(
        _is_full_match(text, windows.RELATIVE_DATE_PATTERN),
        F.date_sub(today, days_back),
    )


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Apply the `RunWindow.parse` rules, marking invalid requests as rejected instead of raising.

    Requests with both a workflow name and a workflow run ID use the workflow's values. All others
    use their direct arguments, falling back to defaults. Values are only pattern-matched, never
    evaluated.
    """
    is_workflow = (
        F.col("workflow_name").isNotNull() & F.col("workflow_run_id").isNotNull()
    )

    def resolve_argument(bound: str, default: str) -> Column:
        direct_value = F.coalesce(f"running_{bound}", F.lit(default))
        return F.when(is_workflow, F.col(f"workflow_{bound}")).otherwise(direct_value)

    arguments = requests.select(
        "run_id",
        F.when(is_workflow, "workflow").otherwise("direct").alias("entry_point"),
        F.col("started_at").cast("date").alias("today"),
        resolve_argument("from", windows.DEFAULT_FROM).alias("from_text"),
        resolve_argument("to", windows.DEFAULT_TO).alias("to_text"),
    )
    is_daily = F.col("from_text") == windows.DAILY_FROM

    def parse_date(name: str) -> Column:
        text = F.col(name)
        return F.when(is_daily, _parse_relative_date(text, F.col("today"))).otherwise(
            _parse_explicit_date(text)
        )

    parsed = arguments.withColumns(
        {"since_dt": parse_date("from_text"), "as_of_dt": parse_date("to_text")}
    )
    is_valid = F.col("since_dt").isNotNull() & F.col("as_of_dt").isNotNull()
    return parsed.select(
        "run_id",
        "entry_point",
        F.when(~is_valid, "rejected")
        .when(is_daily, "daily")
        .otherwise("explicit")
        .alias("run_mode"),
        *(
            F.when(is_valid, F.col(name)).alias(name)
            for name in ("since_dt", "as_of_dt")
        ),
    )


def run_request_resolution(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each scheduler request to a run window and count the rows it would load.

    `rows_after_as_of` counts how many of those rows were updated after the as-of date. The facts
    are scanned once to build a daily row-count histogram, regardless of the number of requests.
    """
    warehouse = open_warehouse(spark, source)
    daily_counts = warehouse.facts.groupBy(F.col(UPDATED_ON).alias("day")).count()
    histogram = daily_counts.agg(F.collect_list(F.struct("day", "count"))).scalar()
    resolved = resolve_requests(warehouse.table(RUN_REQUESTS)).withColumn(
        "histogram", histogram
    )

    def count_rows_since(start_date: Column) -> Column:
        buckets = F.filter("histogram", lambda bucket: bucket["day"] >= start_date)
        total = F.aggregate(
            buckets["count"], F.lit(0).cast("long"), lambda acc, x: acc + x
        )
        return F.when(start_date.isNotNull(), total)

    return resolved.withColumns(
        {
            "fact_rows": count_rows_since(F.col("since_dt")),
            "rows_after_as_of": count_rows_since(
                F.greatest("since_dt", F.date_add("as_of_dt", 1))
            ),
        }
    ).drop("histogram")
