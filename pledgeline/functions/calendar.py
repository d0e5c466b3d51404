"""Business-day arithmetic in constant time per row.

A closed-form expression maps weekdays to consecutive ordinals, and a small literal lookup table
holds the number of holidays before each ordinal. Counting business days is then a subtraction,
regardless of the date range, with no date sequence generation or joins.
"""

from bisect import bisect_left
from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.functions.text import sql_string_literal

FIRST_MONDAY = date(1970, 1, 5)

# Holidays are embedded in the query plan, so their count is capped. This allows 250 a year for
# two centuries.
MAX_HOLIDAYS = 50_000

# Fall back to a per-row scan when holidays span more weekdays than this (e.g. with a 9999-12-31 sentinel).
MAX_TABLE_SPAN = 20_000


class BusinessCalendar:
    """Monday-to-Friday calendar excluding the given holidays. Null, duplicate and weekend holidays are ignored."""

    def __init__(self, holidays: Iterable[date | None] = ()):
        self._days = sorted(
            {(day - FIRST_MONDAY).days for day in holidays if day and day.weekday() < 5}
        )
        self._weekday_numbers = [day // 7 * 5 + day % 7 for day in self._days]

    @classmethod
    def from_table(
        cls, holidays: DataFrame, column: str = "jour_ferie"
    ) -> "BusinessCalendar":
        """Build a calendar from a holiday table, raising `ValueError` if it exceeds `MAX_HOLIDAYS` distinct dates."""
        rows = holidays.select(column).distinct().take(MAX_HOLIDAYS + 1)
        if len(rows) > MAX_HOLIDAYS:
            raise ValueError(f"{column} holds more than {MAX_HOLIDAYS} distinct dates")
        return cls(day for (day,) in rows)

    def open_days(self, first: date, last: date) -> list[date]:
        """Return the business days from `first` to `last`, inclusive."""
        holidays = set(self._days)
        days = range((first - FIRST_MONDAY).days, (last - FIRST_MONDAY).days + 1)
        return [
            FIRST_MONDAY + timedelta(day)
            for day in days
            if day % 7 < 5 and day not in holidays
        ]

    def days_between(self, start: str, end: str) -> Column:
        """Count the business days in `[start, end)`. Return 0 if `end` precedes `start` or either is null."""
        return F.expr(f"greatest({self._ordinal(end)} - {self._ordinal(start)}, 0)")

    def is_business_day(self, day: str) -> Column:
        """Check whether `day` is a weekday and not a holiday."""
        return F.expr(f"{self._ordinal(f'date_add({day}, 1)')} > {self._ordinal(day)}")

    def add_days(self, day: str, count: str) -> Column:
        """Add `count` business days to `day`. Return `day` if `count` is 0, or null if it is negative."""
        ordinal = f"({self._ordinal(f'date_add({day}, 1)')} + {count} - 1)"
        holiday_ordinals = [
            number - prior_holidays
            for prior_holidays, number in enumerate(self._weekday_numbers)
        ]
        weekday_number = (
            f"({ordinal} + {_count_below_sql(holiday_ordinals, f'({ordinal} + 1)')})"
        )
        target_date = f"date_add(DATE'{FIRST_MONDAY}', int({weekday_number} + 2 * floor({weekday_number} / 5)))"
        return F.expr(
            f"CASE WHEN {count} = 0 THEN {day} WHEN {count} > 0 THEN {target_date} END"
        )

    def next_open_weekday(self, day: str, weekday: int) -> Column:
        """Return the first non-holiday date after `day` that falls on `weekday` (Monday is 0)."""
        next_open: dict[int, int] = {}
        for holiday in reversed(self._days):
            if holiday % 7 == weekday:
                next_open[holiday] = next_open.get(holiday + 7, holiday + 7)
        candidate = f"(datediff({day}, DATE'{FIRST_MONDAY}') + pmod({weekday} - weekday({day}) - 1, 7) + 1)"
        adjusted = f"try_element_at(map_from_arrays({_int_array_literal(next_open)}, {_int_array_literal(next_open.values())}), {candidate})"
        return F.expr(
            f"date_add(DATE'{FIRST_MONDAY}', coalesce({adjusted}, {candidate}))"
        )

    def _ordinal(self, day: str) -> str:
        """Return SQL for the signed business-day count from `FIRST_MONDAY` up to but excluding `day`."""
        weekday_number = _weekday_ordinal_sql(day)
        return f"({weekday_number} - {_count_below_sql(self._weekday_numbers, weekday_number)})"


def register_sql_function(
    spark: SparkSession, name: str = "business_days_between"
) -> None:
    """Register `name(start_date, end_date, holidays)` as a temporary SQL function.

    It matches `BusinessCalendar.days_between`, but takes a nullable holiday array that can vary
    by row. Spark inlines the body, so no Python runs per row.
    """
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(start_date DATE, end_date DATE, holidays ARRAY<DATE>)
        RETURNS BIGINT
        RETURN CASE WHEN start_date < end_date
            THEN {_weekday_ordinal_sql("end_date")} - {_weekday_ordinal_sql("start_date")} - size(array_distinct(filter(
                coalesce(holidays, array()),
                holiday -> holiday >= start_date AND holiday < end_date AND weekday(holiday) < 5)))
            ELSE 0 END
        """)


def _weekday_ordinal_sql(day: str) -> str:
    """Return SQL for the signed weekday count from `FIRST_MONDAY` up to but excluding `day`."""
    return f"((datediff({day}, DATE'{FIRST_MONDAY}') - weekday({day})) div 7 * 5 + least(weekday({day}), 5))"


def _count_below_sql(ordinals: Sequence[int], value: str) -> str:
    """Return SQL that counts the `ordinals` less than `value`. `ordinals` must be sorted."""
    if not ordinals:
        return "0"
    span = ordinals[-1] - ordinals[0] + 1
    if span > MAX_TABLE_SPAN:
        return f"size(filter({_int_array_literal(ordinals)}, mark -> mark < {value}))"
    counts = (bisect_left(ordinals, ordinals[0] + offset) for offset in range(span + 1))
    return f"{_int_array_literal(counts)}[int(least(greatest({value} - ({ordinals[0]}), 0), {span}))]"


def _int_array_literal(values: Iterable[int]) -> str:
    """Encode an integer array as a single JSON literal to keep the plan small for the analyzer."""
    return f"from_json({sql_string_literal(str(list(values)))}, 'ARRAY<INT>')"
