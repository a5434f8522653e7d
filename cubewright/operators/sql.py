"""Ad hoc SQL over named DataFrames, with business-day difference functions registered."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import ExitStack
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cubewright.functions.business_days import BusinessCalendar
from cubewright.identifiers import quote_identifier

# Temporary views and functions are session-scoped, so statements are resolved one at a time.
_SESSION_NAMES_LOCK = Lock()


def register_business_day_functions(
    spark: SparkSession, calendar: BusinessCalendar
) -> None:
    """Register `date_diff_exc_weekend(start, end)` and `date_diff_exc_holiday(start, end)`.

    These are SQL UDFs, which Spark inlines into the plan, so they have no overhead compared with
    the equivalent DataFrame expression.
    """
    calendars = {
        "date_diff_exc_weekend": calendar.without_holidays(),
        "date_diff_exc_holiday": calendar,
    }
    for name, function_calendar in calendars.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(start_day DATE, end_day DATE) "
            f"RETURNS INT RETURN {function_calendar.days_between_sql('start_day', 'end_day')}"
        )


def run_sql(
    spark: SparkSession,
    statement: str,
    dataframes: Mapping[str, DataFrame],
    calendar: BusinessCalendar,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run `statement` with each of `dataframes` registered as a temporary view under its alias.

    `parameters` are bound to `:name` markers and never interpolated into the SQL text. The views
    exist only while the statement is resolved; any temporary view they shadow is then restored.
    """
    with _SESSION_NAMES_LOCK, ExitStack() as cleanup:
        register_business_day_functions(spark, calendar)
        for alias, df in dataframes.items():
            view_name = quote_identifier(alias)
            if (
                spark.catalog.tableExists(view_name)
                and spark.catalog.getTable(view_name).isTemporary
            ):
                cleanup.callback(
                    spark.table(view_name).createOrReplaceTempView, view_name
                )
            else:
                cleanup.callback(spark.catalog.dropTempView, alias)
            df.createOrReplaceTempView(view_name)
        return spark.sql(statement, args=dict(parameters or {}))
