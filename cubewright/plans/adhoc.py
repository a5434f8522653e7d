"""Ad hoc SQL queries over the warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cubewright.operators.sql import run_sql
from cubewright.schemas import FACTS, PRODUCTS
from cubewright.sources.warehouse import Source, open_warehouse
from cubewright.windows import BACKFILL_WINDOW

# Business days from order to delivery per category. Pre-aggregating by product avoids join skew
# on best-selling products.
DELIVERY_DAYS_BY_CATEGORY_SQL = """
    WITH per_product AS (
        SELECT product_key,
               count(*) AS row_count,
               count(item_created_at_dt, last_del_status_dt) AS measured_rows,
               sum(date_diff_exc_weekend(item_created_at_dt, last_del_status_dt)) AS weekdays,
               sum(date_diff_exc_holiday(item_created_at_dt, last_del_status_dt)) AS workdays
        FROM facts
        WHERE item_updated_at_dt >= :since
        GROUP BY product_key
    )
    SELECT commercial_cat,
           sum(row_count) AS row_count,
           sum(measured_rows) AS measured_rows,
           sum(weekdays) AS days_exc_weekend,
           sum(workdays) AS days_exc_holiday
    FROM per_product LEFT JOIN products USING (product_key)
    GROUP BY commercial_cat
"""


def sql_over_frames(
    spark: SparkSession,
    source: Source,
    statement: str = DELIVERY_DAYS_BY_CATEGORY_SQL,
    inputs: Mapping[str, str | DataFrame] = MappingProxyType(
        {"facts": FACTS, "products": PRODUCTS}
    ),
    parameters: Mapping[str, Any] = MappingProxyType({"since": BACKFILL_WINDOW.since}),
) -> DataFrame:
    """Run a SQL statement over named inputs; defaults to delivery days per category.

    `inputs` maps each alias to a table name or a DataFrame. The statement may call
    `date_diff_exc_weekend` and `date_diff_exc_holiday`, and receives `parameters` as bound values.
    """
    warehouse = open_warehouse(spark, source)
    dataframes = {
        alias: (
            warehouse.table(table_or_df)
            if isinstance(table_or_df, str)
            else table_or_df
        )
        for alias, table_or_df in inputs.items()
    }
    return run_sql(spark, statement, dataframes, warehouse.calendar, parameters)
