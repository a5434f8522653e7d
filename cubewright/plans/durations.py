"""The cube's 53 duration columns in business days: 43 lead times and 10 ages."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cubewright.functions.business_days import BusinessCalendar
from cubewright.milestones import (
    AT_DC,
    BACK_AT_SELLER,
    BEING_RETURNED,
    CANCELED,
    CONFIRMED,
    CREATED,
    DC_CANCELED,
    DC_REJECTED,
    DC_RETURNED,
    DC_SCHEDULED,
    DELIVERED,
    IN_PROGRESS,
    LAST_AT_DC,
    PLACED,
    READY_TO_SHIP,
    REJECTED,
    RETURNED,
    SHIPPED,
)
from cubewright.schemas import ITEM_KEY, UPDATED_AT
from cubewright.sources.warehouse import Source, open_warehouse
from cubewright.windows import BACKFILL_WINDOW

# Cube column -> (start, end). Dashboards depend on these names, including the misspellings.
LEAD_TIMES_EXC_HOLIDAY = {
    "places_to_confirmed": (PLACED, CONFIRMED),
    "confirmed_to_inprogress": (CONFIRMED, IN_PROGRESS),
    "inprogress_to_rts": (IN_PROGRESS, READY_TO_SHIP),
    "rts_to_delivered": (READY_TO_SHIP, DELIVERED),
    "rts_to_atdc": (READY_TO_SHIP, AT_DC),
    "placed_to_delivered": (PLACED, DELIVERED),
    "confirmed_to_delivered": (CONFIRMED, DELIVERED),
    "atdc_to_delivered": (AT_DC, DELIVERED),
    "inprogress_to_delivered": (IN_PROGRESS, DELIVERED),
    "creation_to_confirmed": (CREATED, CONFIRMED),
    "rts_to_shipped": (READY_TO_SHIP, SHIPPED),
    "shipped_to_deliver": (SHIPPED, DELIVERED),
    "creation_to_deliver": (CREATED, DELIVERED),
    "creation_to_reject": (CREATED, REJECTED),
    "beingreturned_to_returned": (BEING_RETURNED, RETURNED),
    "creation_to_cancel": (CREATED, CANCELED),
    "confirmed_to_cancel": (CONFIRMED, CANCELED),
}
LEAD_TIMES_EXC_WEEKEND = {
    "atdc_to_dccanceled_wk": (AT_DC, DC_CANCELED),
    "atdc_to_dcreturned_wk": (AT_DC, DC_RETURNED),
    "atdc_to_dcscheduled_wk": (AT_DC, DC_SCHEDULED),
    "atdc_to_delivered_wk": (AT_DC, DELIVERED),
    "atdc_to_rejection_wk": (AT_DC, REJECTED),
    "atdc_to_returned_wk": (AT_DC, RETURNED),
    "beingreturn_to_dcreturned_wk": (BEING_RETURNED, DC_RETURNED),
    # Despite its name, this ends at the rejection date, for backward compatibility.
    "beingreturn_to_returned_wk": (BEING_RETURNED, REJECTED),
    "creation_to_atdc_wk": (CREATED, AT_DC),
    "creation_to_canceled_wk": (CREATED, CANCELED),
    "creation_to_confirmed_wk": (CREATED, CONFIRMED),
    "creation_to_dcreturned_wk": (CREATED, DC_RETURNED),
    "creation_to_delivered_wk": (CREATED, DELIVERED),
    "creation_to_rejection_wk": (CREATED, REJECTED),
    "creation_to_returned_wk": (CREATED, RETURNED),
    "dccancled_to_dcreturntoseller_wk": (DC_CANCELED, BACK_AT_SELLER),
    "dcrejected_to_dcreturntoseller_wk": (DC_REJECTED, BACK_AT_SELLER),
    "dcreturned_to_dcreturntoseller_wk": (DC_RETURNED, BACK_AT_SELLER),
    "inprogress_to_readytoship_wk": (IN_PROGRESS, READY_TO_SHIP),
    "inprogress_to_delivered_wk": (IN_PROGRESS, DELIVERED),
    "readytoship_to_atdc_wk": (READY_TO_SHIP, AT_DC),
    "readytoship_to_delivered_wk": (READY_TO_SHIP, DELIVERED),
    "rejected_to_dcrejected_wk": (REJECTED, DC_REJECTED),
    "returned_to_dcreturned_wk": (RETURNED, DC_RETURNED),
    "beingreturned_to_returntoseller_wk": (BEING_RETURNED, BACK_AT_SELLER),
    "confirmed_to_inprogess_wk": (CONFIRMED, IN_PROGRESS),
}

# Cube column -> milestone whose age is measured at the as-of date, even for completed items.
AGES_EXC_HOLIDAY = {
    "confirmation_to_date": CONFIRMED,
    "inprogress_to_date": IN_PROGRESS,
    "rts_to_date": READY_TO_SHIP,
    "first_at_dc_to_date": AT_DC,
    "last_at_dc_to_date": LAST_AT_DC,
    "creation_to_date": CREATED,
}
AGES_EXC_WEEKEND = {
    "atdc_to_today_wk": AT_DC,
    "confirmed_to_today_wk": CONFIRMED,
    "creation_to_today_wk": CREATED,
    "rts_to_today_wk": READY_TO_SHIP,
}

# The only duration column that the cube stores as a double.
DOUBLE_TYPE_DURATION_COLUMN = "rts_to_today_wk"

AGE_COLUMNS = [*AGES_EXC_HOLIDAY, *AGES_EXC_WEEKEND]
DURATION_COLUMNS = [*LEAD_TIMES_EXC_HOLIDAY, *LEAD_TIMES_EXC_WEEKEND, *AGE_COLUMNS]


def lead_time_expressions(
    lead_times: Mapping[str, tuple[str, str]], calendar: BusinessCalendar
) -> dict[str, str]:
    """Return the SQL expression that computes each lead time from the fact columns."""
    return {
        name: calendar.days_between_sql(*dates) for name, dates in lead_times.items()
    }


def age_expressions(calendar: BusinessCalendar, as_of: date) -> dict[str, str]:
    """Return the SQL expression that computes each milestone age from the fact columns."""
    age_specs = (
        (AGES_EXC_HOLIDAY, calendar),
        (AGES_EXC_WEEKEND, calendar.without_holidays()),
    )
    ages = {
        name: age_calendar.days_between_sql(milestone, as_of)
        for milestones, age_calendar in age_specs
        for name, milestone in milestones.items()
    }
    return {
        **ages,
        DOUBLE_TYPE_DURATION_COLUMN: f"double({ages[DOUBLE_TYPE_DURATION_COLUMN]})",
    }


def duration_expressions(calendar: BusinessCalendar, as_of: date) -> dict[str, str]:
    return {
        **lead_time_expressions(LEAD_TIMES_EXC_HOLIDAY, calendar),
        **lead_time_expressions(LEAD_TIMES_EXC_WEEKEND, calendar.without_holidays()),
        **age_expressions(calendar, as_of),
    }


def project(
    df: DataFrame, columns: Iterable[str], expressions: Mapping[str, str]
) -> DataFrame:
    """Select `columns`, computing those in `expressions` and passing the rest through."""
    return df.selectExpr(
        *(f"{expressions.get(name, name)} AS {name}" for name in columns)
    )


def _project_with_fact_keys(
    facts: DataFrame, expressions: Mapping[str, str]
) -> DataFrame:
    return project(facts, [ITEM_KEY, UPDATED_AT, *expressions], expressions)


def lead_times_exc_holiday(spark: SparkSession, source: Source) -> DataFrame:
    """Compute 17 lead times per fact row, excluding weekends and holidays."""
    warehouse = open_warehouse(spark, source)
    lead_times = lead_time_expressions(LEAD_TIMES_EXC_HOLIDAY, warehouse.calendar)
    return _project_with_fact_keys(warehouse.facts, lead_times)


def lead_times_exc_weekend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute 26 delivery, cancellation and return lead times per fact row, excluding weekends."""
    warehouse = open_warehouse(spark, source)
    lead_times = lead_time_expressions(LEAD_TIMES_EXC_WEEKEND, warehouse.weekdays)
    return _project_with_fact_keys(warehouse.facts, lead_times)


def milestone_ageing(
    spark: SparkSession, source: Source, as_of: date = BACKFILL_WINDOW.as_of
) -> DataFrame:
    """Compute 10 ages in business days per fact row; negative for milestones after `as_of`."""
    warehouse = open_warehouse(spark, source)
    return _project_with_fact_keys(
        warehouse.facts, age_expressions(warehouse.calendar, as_of)
    )
