from datetime import date, datetime
from itertools import product

import pytest

from cubewright import RunWindow
from cubewright.plans.requests import resolve_requests
from cubewright.schemas import RUN_REQUESTS
from tests.support import create_table_df, values

CLOCK = datetime(2023, 3, 1, 6)

# Date parameter strings, including synthetic SQL injection payloads.
DATE_STRINGS = [
    *(
        "current_date-1",
        "current_date",
        "current_date-30",
        "current_date-12345",
        "CURRENT_DATE",
    ),
    *(
        "01062023",
        "29022024",
        "29022023",
        "31121899",
        "1062023",
        "01062023\n",
        "٠١٠٦٢٠٢٣",
        "",
    ),
    *("current_date; DROP TABLE product", "01062023') OR ('1'='1"),
]


def test_explicit_dates_are_parsed_as_day_month_year():
    window = RunWindow.parse("01062023", "02012023", CLOCK)
    assert (window.since, window.as_of, window.until) == (
        date(2023, 6, 1),
        date(2023, 1, 2),
        None,
    )


def test_daily_window_starts_on_previous_day():
    assert RunWindow.daily(CLOCK) == RunWindow(
        date(2023, 2, 28), date(2023, 3, 1), CLOCK
    )
    assert RunWindow.parse("current_date-1", "current_date-2", CLOCK).as_of == date(
        2023, 2, 27
    )


def test_resolve_requests_matches_run_window_parse(spark):
    date_pairs = list(product(DATE_STRINGS, repeat=2))
    requests = [
        (n, CLOCK, None, None, None, None, *pair) for n, pair in enumerate(date_pairs)
    ]
    resolved_df = resolve_requests(create_table_df(spark, RUN_REQUESTS, requests))
    accepted_count = 0
    for run_id, _, mode, since, as_of in values(resolved_df):
        if mode == "rejected":
            with pytest.raises(ValueError):
                RunWindow.parse(*date_pairs[run_id], CLOCK)
        else:
            accepted_count += 1
            assert RunWindow.parse(*date_pairs[run_id], CLOCK) == RunWindow(
                since, as_of, CLOCK
            )
    assert accepted_count == 3 + 2 * 2


def test_defaults_apply_only_to_direct_requests(spark):
    requests = [(1, CLOCK, "nightly", "run-1"), (2, CLOCK, "nightly", None)]
    assert values(resolve_requests(create_table_df(spark, RUN_REQUESTS, requests))) == [
        (1, "workflow", "rejected", None, None),
        (2, "direct", "explicit", date(2023, 1, 1), date(2023, 6, 1)),
    ]
