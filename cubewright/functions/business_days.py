"""Business-day arithmetic as native Spark expressions.

Each date maps to an ordinal that increments only on business days. The number of business days
between two dates is the difference of their ordinals, which takes constant time per row and needs
no join or Python UDF.

The expressions are built as SQL strings, so DataFrame code and the SQL functions exposed by
`operators.sql` share one definition.
"""

from __future__ import annotations

from bisect import bisect_right
from calendar import FRIDAY, SATURDAY
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubewright.identifiers import quote_identifier

DEFAULT_WEEKEND = (FRIDAY, SATURDAY)

# The name of a date or timestamp column, or a date literal.
Day = str | date

_EPOCH = date(1970, 1, 1)

# A whole-week offset that makes any epoch day positive, so integer division always rounds down.
_POSITIVE_SHIFT = 7 * 2**29

# Holidays further apart than this get separate lookup arrays, so that an outlier date centuries
# away does not inflate one array with an entry for every day in between.
_MAX_GAP_DAYS = 400


class BusinessCalendar:
    """A market's business days: all dates except weekends and holidays.

    `weekend` holds weekday numbers as in `datetime.date.weekday`, with Monday as 0.
    """

    def __init__(
        self, weekend: Iterable[int] = DEFAULT_WEEKEND, holidays: Iterable[date] = ()
    ) -> None:
        self.weekend = frozenset(int(weekday) for weekday in weekend)
        if not self.weekend < set(range(7)):
            raise ValueError(
                "a weekend is up to six weekday numbers from 0 (Monday) to 6"
            )
        self.holidays = frozenset(holidays)
        # An epoch day plus one of these offsets is a multiple of 7 exactly on that weekend day.
        self._shifts = [
            _POSITIVE_SHIFT + (_EPOCH.weekday() - weekday) % 7
            for weekday in sorted(self.weekend)
        ]
        self._weekday_holidays = sorted(
            (day - _EPOCH).days
            for day in self.holidays
            if day.weekday() not in self.weekend
        )

    @classmethod
    def from_table(
        cls, holidays: DataFrame, weekend: Iterable[int] = DEFAULT_WEEKEND
    ) -> BusinessCalendar:
        """Build a calendar from the distinct `holiday_date` values.

        Collects at most 366 dates per year to the driver, regardless of table size.
        """
        (dates,) = holidays.agg(F.collect_set("holiday_date")).first()
        return cls(weekend, dates)

    def without_holidays(self) -> BusinessCalendar:
        return BusinessCalendar(self.weekend)

    def days_between(self, start: Day, end: Day) -> Column:
        """Count the business days from `start` (exclusive) to `end` (inclusive).

        Equal dates return 0, swapped dates negate the count, and a null date returns null. The
        durations of consecutive intervals therefore sum to the total duration.
        """
        return F.expr(self.days_between_sql(start, end))

    def days_between_sql(self, start: Day, end: Day) -> str:
        """Return `days_between` as a SQL expression."""
        return f"cast({self._ordinal_sql(end)} - {self._ordinal_sql(start)} AS int)"

    def add_days(self, start: Day, days_col: str) -> Column:
        """Return the Nth business day after `start`, reading N from `days_col`.

        The count excludes `start`. Returns `start` if N is zero or negative.
        """
        due_day = self._day_number_sql(
            f"({self._ordinal_sql(start)} + {quote_identifier(days_col)})"
        )
        # Multiply instead of branching so that Spark can eliminate common subexpressions.
        offset = f"({due_day} - unix_date({_date_sql(start)})) * int({quote_identifier(days_col)} > 0)"
        return F.expr(f"date_add({_date_sql(start)}, int({offset}))")

    def _weekday_ordinal(self, epoch_day: int) -> int:
        """Return the business-day ordinal of an epoch day, ignoring holidays."""
        return epoch_day - sum((epoch_day + shift) // 7 for shift in self._shifts)

    def _ordinal_sql(self, day: Day) -> str:
        epoch_day = f"unix_date({_date_sql(day)})"
        excluded_day_counts = [
            f"({epoch_day} + {shift}) div 7" for shift in self._shifts
        ]
        if self._weekday_holidays:
            excluded_day_counts.append(
                _count_at_most_sql(self._weekday_holidays, epoch_day)
            )
        return f"({' - '.join([epoch_day, *excluded_day_counts])})"

    def _day_number_sql(self, ordinal: str) -> str:
        """Build SQL that maps a business-day ordinal to its epoch day, inverting `_ordinal_sql`."""
        # Add back the preceding holidays to get the weekday ordinal.
        post_holiday_ordinals = [
            self._weekday_ordinal(holiday) - prior_count
            for prior_count, holiday in enumerate(self._weekday_holidays)
        ]
        weekday_ordinal = (
            f"{ordinal} + {_count_at_most_sql(post_holiday_ordinals, ordinal)}"
        )
        # Split the offset from the first week of 1970 into whole weeks and a weekday index.
        first_week = [
            day for day in range(7) if (_EPOCH.weekday() + day) % 7 not in self.weekend
        ]
        offset = f"({weekday_ordinal} - ({self._weekday_ordinal(first_week[0])}))"
        weekday_index = f"cast(pmod({offset}, {len(first_week)}) AS int)"
        weeks = f"(({offset} - {weekday_index}) div {len(first_week)})"
        return f"(7 * {weeks} + get({_array_sql(first_week)}, {weekday_index}))"


def _date_sql(day: Day) -> str:
    if isinstance(day, date):
        return f"make_date({day.year}, {day.month}, {day.day})"
    return f"cast({quote_identifier(day)} AS date)"


def _array_sql(values: Iterable[int]) -> str:
    """Build SQL for a constant integer array.

    One constant-folded string is far cheaper to analyse than a literal per element.
    """
    return f"cast(split('{','.join(map(str, values))}', ',') AS array<int>)"


def _count_at_most_sql(thresholds: list[int], value: str) -> str:
    """Build SQL that counts the sorted `thresholds` <= `value`, using precomputed lookup arrays."""
    clusters: list[list[int]] = []
    for threshold in thresholds:
        if not clusters or threshold - clusters[-1][-1] > _MAX_GAP_DAYS:
            clusters.append([])
        clusters[-1].append(threshold)
    lookups = []
    for cluster in clusters:
        lower, upper = cluster[0] - 1, cluster[-1]
        counts = _array_sql(
            bisect_right(cluster, point) for point in range(lower, upper + 1)
        )
        index = f"cast(least(greatest({value} - ({lower}), 0), {upper - lower}) AS int)"
        lookups.append(f"get({counts}, {index})")
    return f"({' + '.join(lookups) or '0'})"
