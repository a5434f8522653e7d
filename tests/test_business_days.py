from datetime import date, datetime, timedelta
from itertools import product

import pytest

from cubewright import BusinessCalendar
from cubewright.schemas import HOLIDAYS
from tests.support import create_table_df, values

DAY = timedelta(days=1)

# Consecutive holidays spanning a weekend, isolated holidays, and two outlier dates.
DAYS_OFF = {
    *(date(2023, 4, 20) + n * DAY for n in range(6)),
    *(date(2023, 1, 7), date(2023, 1, 25), date(2024, 2, 29)),
    *(date(1969, 12, 31), date(9999, 12, 30)),
}
DAYS = [
    *(date(2023, 4, 17) + n * DAY for n in range(12)),
    *(
        date(1969, 12, 29),
        date(1970, 1, 1),
        date(2023, 1, 25),
        date(2024, 2, 28),
        date(2026, 1, 1),
    ),
]
WEEKENDS = [(4, 5), (5, 6), (3,), (), (0, 1, 2, 3, 4, 5)]


def is_business_day(day, weekend):
    return day.weekday() not in weekend and day not in DAYS_OFF


def brute_force_count_business_days(start, end, weekend):
    if end < start:
        return -brute_force_count_business_days(end, start, weekend)
    return sum(
        is_business_day(start + n * DAY, weekend)
        for n in range(1, (end - start).days + 1)
    )


def brute_force_add_business_days(day, n_days, weekend):
    while n_days > 0:
        day += DAY
        n_days -= is_business_day(day, weekend)
    return day


@pytest.mark.parametrize("weekend", WEEKENDS)
def test_days_between_matches_brute_force(spark, weekend):
    date_pairs_df = spark.createDataFrame(
        list(product([*DAYS, None], repeat=2)), "a date, b date"
    )
    result_df = date_pairs_df.withColumn(
        "days", BusinessCalendar(weekend, DAYS_OFF).days_between("a", "b")
    )
    for start, end, n_days in values(result_df):
        assert n_days == (
            brute_force_count_business_days(start, end, weekend)
            if start and end
            else None
        )


@pytest.mark.parametrize("weekend", WEEKENDS)
def test_add_days_matches_brute_force(spark, weekend):
    cases = list(product([*DAYS, None], [None, -2, 0, 1, 2, 3, 4, 5, 9, 365]))
    df = spark.createDataFrame(cases, "start date, n int")
    result_df = df.withColumn(
        "due", BusinessCalendar(weekend, DAYS_OFF).add_days("start", "n")
    )
    for start, n_days, due_date in values(result_df):
        assert due_date == (
            None
            if None in (start, n_days)
            else brute_force_add_business_days(start, n_days, weekend)
        )


def test_days_between_excludes_start_and_includes_end(spark):
    calendar = BusinessCalendar(holidays=[date(2023, 1, 7), date(2023, 1, 25)])
    # (start, end, days excluding weekends, days excluding weekends and holidays)
    cases = [
        (date(2023, 1, 2), date(2023, 1, 2), 0, 0),
        (date(2023, 1, 5), date(2023, 1, 6), 0, 0),
        (date(2023, 1, 6), date(2023, 1, 8), 1, 1),
        (date(2023, 1, 24), date(2023, 1, 25), 1, 0),
        (date(2023, 1, 25), date(2023, 1, 26), 1, 1),
        (date(2023, 1, 29), date(2023, 1, 22), -5, -4),
        (date(2023, 1, 1), date(2023, 6, 1), 109, 108),
    ]
    for start, end, *expected in cases:
        count_exprs = (
            cal.days_between(start, end)
            for cal in (calendar.without_holidays(), calendar)
        )
        assert list(spark.range(1).select(*count_exprs).first()) == expected


def test_timestamp_is_truncated_to_date(spark):
    df = spark.createDataFrame(
        [(datetime(2023, 1, 1, 23, 59),)], "`odd name` timestamp_ntz"
    )
    days_expr = BusinessCalendar().days_between("odd name", date(2023, 1, 2))
    assert values(df.select(days_expr)) == [(1,)]


def test_ignores_duplicate_and_null_holidays(spark):
    rows = [("2023-01-25", "one name"), ("2023-01-25", "another"), (None, "undated")]
    assert BusinessCalendar.from_table(
        create_table_df(spark, HOLIDAYS, rows)
    ).holidays == {date(2023, 1, 25)}


def test_outlier_holidays_do_not_inflate_sql_expression():
    assert len(BusinessCalendar(holidays=DAYS_OFF).days_between_sql("a", "b")) < 5000


@pytest.mark.parametrize("weekend", [range(7), [7], [-1]])
def test_rejects_invalid_weekend(weekend):
    with pytest.raises(ValueError, match="weekend"):
        BusinessCalendar(weekend)
