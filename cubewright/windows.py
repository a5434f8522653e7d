"""Run windows: the update date range, as-of date and timestamp of a run."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime, timedelta

# This exact "from" value requests a daily run.
DAILY_FROM = "current_date-1"
# The "to" value of a daily run: today minus an optional number of days.
RELATIVE_DATE_PATTERN = r"current_date(?:-([0-9]{1,4}))?"
# The "from" and "to" format for all other runs: DDMMYYYY.
EXPLICIT_DATE_PATTERN = r"([0-9]{2})([0-9]{2})([0-9]{4})"
MIN_DATE = date(1900, 1, 1)

# Defaults for a directly started run that omits "from" or "to".
DEFAULT_FROM, DEFAULT_TO = "01012023", "01062023"


@dataclass(frozen=True)
class RunWindow:
    """A run's update date range, from `since` to `until` inclusive; `None` means unbounded.

    `as_of` does not filter rows. It is only the reference date for ages, so a milestone after it
    has a negative age. `clock` is used as the refresh timestamp of every row.
    """

    since: date | None
    as_of: date
    clock: datetime
    until: date | None = None

    @classmethod
    def parse(cls, from_text: str, to_text: str, run_time: datetime) -> RunWindow:
        """Parse a scheduler's "from" and "to" values, raising `ValueError` if either is invalid."""
        if from_text != DAILY_FROM:
            return cls(
                _parse_explicit_date(from_text), _parse_explicit_date(to_text), run_time
            )
        match = re.fullmatch(RELATIVE_DATE_PATTERN, to_text)
        if not match:
            raise ValueError(
                f"a daily run ends at current_date or current_date-N, not {to_text!r}"
            )
        today = run_time.date()
        return cls(
            today - timedelta(days=1),
            today - timedelta(days=int(match[1] or 0)),
            run_time,
        )

    @classmethod
    def daily(cls, run_time: datetime) -> RunWindow:
        """Return the window for rows updated since yesterday, with today as the as-of date."""
        return cls.parse(DAILY_FROM, "current_date", run_time)


def _parse_explicit_date(text: str) -> date:
    match = re.fullmatch(EXPLICIT_DATE_PATTERN, text)
    if not match:
        raise ValueError(f"not a day-month-year date of eight digits: {text!r}")
    day, month, year = map(int, match.groups())
    if date(year, month, day) < MIN_DATE:
        raise ValueError(f"{text!r} lies before {MIN_DATE}")
    return date(year, month, day)


# Defaults for jobs and reports. They are fixed so that calls without dates are reproducible.
DEFAULT_CLOCK = datetime(2023, 7, 5, 6)
BACKFILL_WINDOW = RunWindow.parse(DEFAULT_FROM, DEFAULT_TO, DEFAULT_CLOCK)
DAILY_WINDOW = RunWindow.daily(DEFAULT_CLOCK)
