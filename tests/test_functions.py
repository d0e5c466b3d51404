from datetime import date, datetime, timedelta
from itertools import count, islice

import pytest

from pledgeline.functions import calendar as calendar_module
from pledgeline.functions.calendar import BusinessCalendar, register_sql_function
from pledgeline.functions.order_codes import published_order_id
from pledgeline.functions.text import (
    parse_integer,
    parse_rounded_integer,
    sql_string_literal,
)
from pledgeline.functions.times import (
    combine_date_time,
    hour_boundaries,
    minute_boundaries,
    truncate_to_hour,
    time_of_day,
)
from pledgeline.plans.run import months_before

# Dates around the Unix epoch, where day numbers change sign: a full holiday week, a duplicate, a Saturday and a null.
HOLIDAYS = [
    date(1969, 12, 22) + timedelta(offset)
    for offset in (0, 1, 2, 3, 4, 5, 7, 7, 14, 18, 21)
] + [None]
DAYS = [date(1969, 12, 15) + timedelta(offset) for offset in range(36)]

CALENDARS = {
    "none": [],
    "some": HOLIDAYS,
    "with a far placeholder": [*HOLIDAYS, date(9999, 12, 31)],
}


def is_business_day(day, holidays):
    return day.weekday() < 5 and day not in holidays


def brute_force_business_days(start, end, holidays):
    """Count business days in [start, end) by checking each date."""
    if start is None or end is None:
        return 0
    return sum(
        is_business_day(start + timedelta(offset), holidays or [])
        for offset in range((end - start).days)
    )


def business_days_after(day, holidays):
    return (
        candidate
        for offset in count(1)
        if is_business_day(candidate := day + timedelta(offset), holidays)
    )


def evaluate(spark, schema, rows, *columns):
    results = spark.createDataFrame(rows, schema).select(*columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in results]


@pytest.mark.parametrize("holidays", CALENDARS.values(), ids=CALENDARS)
class TestBusinessCalendar:
    def test_days_between_matches_brute_force(self, spark, holidays):
        endpoints = [*DAYS, None, date(1960, 2, 29), date(1981, 7, 5)]
        pairs = [(start, end) for start in endpoints for end in endpoints]
        actual = evaluate(
            spark,
            "a date, b date",
            pairs,
            BusinessCalendar(holidays).days_between("a", "b"),
        )
        assert actual == [brute_force_business_days(*pair, holidays) for pair in pairs]

    def test_add_days_matches_brute_force(self, spark, holidays):
        cases = [(day, days) for day in DAYS for days in (1, 2, 5, 6, 23, 1000)]
        edge_cases = [(DAYS[5], 0), (DAYS[0], -1), (DAYS[0], None), (None, 3)]
        actual = evaluate(
            spark,
            "a date, n int",
            cases + edge_cases,
            BusinessCalendar(holidays).add_days("a", "n"),
        )
        expected = [
            next(islice(business_days_after(day, holidays), days - 1, None))
            for day, days in cases
        ]
        assert actual == [*expected, DAYS[5], None, None, None]

    def test_business_days_and_next_open_weekday_match_brute_force(
        self, spark, holidays
    ):
        calendar = BusinessCalendar(holidays)
        columns = [
            calendar.is_business_day("a"),
            *(calendar.next_open_weekday("a", weekday) for weekday in range(5)),
        ]
        assert evaluate(spark, "a date", [(day,) for day in DAYS], *columns) == [
            (
                is_business_day(day, holidays),
                *(
                    next(
                        d
                        for d in business_days_after(day, holidays)
                        if d.weekday() == weekday
                    )
                    for weekday in range(5)
                ),
            )
            for day in DAYS
        ]
        assert calendar.open_days(DAYS[0], DAYS[-1]) == [
            day for day in DAYS if is_business_day(day, holidays)
        ]


def test_business_days_sql_function_matches_brute_force(spark):
    register_sql_function(spark)
    endpoints = [*DAYS[::3], None]
    cases = [
        (start, end, holidays)
        for start in endpoints
        for end in endpoints
        for holidays in (None, [], HOLIDAYS)
    ]
    df = spark.createDataFrame(cases, "a date, b date, off array<date>")
    actual = spark.sql(
        "SELECT business_days_between(a, b, off) AS days FROM {rows}", rows=df
    )
    assert actual.dtypes == [("days", "bigint")]
    assert [row.days for row in actual.collect()] == [
        brute_force_business_days(*case) for case in cases
    ]


def test_rejects_oversized_holiday_table(spark, monkeypatch):
    monkeypatch.setattr(calendar_module, "MAX_HOLIDAYS", 10)
    with pytest.raises(ValueError, match="more than 10"):
        BusinessCalendar.from_table(
            spark.range(11).selectExpr("date_from_unix_date(int(id)) AS jour_ferie")
        )


def test_parse_integer(spark):
    # Synthetic inputs, many of them deliberately malformed.
    valid = {
        "7": 7,
        " +007 ": 7,
        "-0": 0,
        "0" * 30 + "5": 5,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    cases = valid | dict.fromkeys(
        [str(2**63), "", " ", "-", "7.0", "7e1", "\t7", "7\n", "1 2", "٧", "7L", None]
    )
    assert evaluate(
        spark, "t string", [(text,) for text in cases], parse_integer("t")
    ) == list(cases.values())


def test_parse_rounded_integer_rounds_half_away_from_zero(spark):
    valid = {
        "3": 3,
        "03.0": 3,
        "2.5": 3,
        "-2.5": -3,
        "-0.4": 0,
        "2.4" + "9" * 50: 2,
        "0" * 50 + "1.5": 2,
    }
    cases = valid | dict.fromkeys(
        ["3.", ".5", "2,0", "3:1", f"{2**63 - 1}.5", "9" * 50, None]
    )
    actual = evaluate(
        spark, "t string", [(text,) for text in cases], parse_rounded_integer("t")
    )
    assert actual == list(cases.values())


def test_sql_string_literal_escapes_quotes_and_backslashes(spark):
    text = "l'heure \\' \\n \"é\""
    assert spark.range(1).selectExpr(sql_string_literal(text)).first()[0] == text


def test_combine_date_time(spark):
    day = date(2021, 3, 28)
    valid = {
        "2:5:9": datetime(2021, 3, 28, 2, 5, 9),
        "23:59:59": datetime(2021, 3, 28, 23, 59, 59),
    }
    cases = valid | dict.fromkeys(
        [
            "24:00:00",
            "1:60:0",
            "1:0:60",
            "09:30",
            " 9:30:00",
            "9:30:00\n",
            "14h05",
            "",
            None,
        ]
    )
    actual = evaluate(
        spark,
        "d date, t string",
        [(day, text) for text in cases],
        combine_date_time("d", "t"),
    )
    assert actual == list(cases.values())


def test_durations_count_boundaries_and_ignore_daylight_saving(spark):
    cases = {
        (datetime(2021, 6, 1, 9, 59), datetime(2021, 6, 1, 10, 1)): (1, 2),
        (datetime(2021, 6, 1, 10, 59, 59), datetime(2021, 6, 1, 10, 0, 1)): (0, -59),
        (datetime(2021, 3, 28, 2, 30), datetime(2021, 3, 28, 3, 30)): (1, 60),
        (datetime(1969, 12, 31, 23, 59, 59), datetime(1970, 1, 1)): (1, 1),
        (None, datetime(2021, 6, 1)): (None, None),
    }
    columns = hour_boundaries("a", "b"), minute_boundaries("a", "b")
    assert evaluate(
        spark, "a timestamp_ntz, b timestamp_ntz", list(cases), *columns
    ) == list(cases.values())


def test_time_parts_within_daylight_saving_gap(spark):
    rows = [(datetime(2021, 3, 28, 2, 5, 9, 999_999),)]
    parts = evaluate(
        spark, "a timestamp_ntz", rows, time_of_day("a"), truncate_to_hour("a")
    )
    assert parts == [("02:05:09", datetime(2021, 3, 28, 2))]


def test_published_order_id(spark):
    orders = [("380", 90001, date(2021, 6, 15)), ("380", None, date(2021, 6, 15))]
    ids = evaluate(
        spark,
        "num_ett string, num_cmd bigint, date_cre_cmd date",
        orders,
        published_order_id(),
    )
    assert ids == ["380-90001-2021-06-15", None]


@pytest.mark.parametrize(
    ("day", "months", "expected"),
    [
        (date(2022, 3, 31), 16, date(2020, 11, 30)),
        (date(2020, 3, 31), 1, date(2020, 2, 29)),
        (date(2022, 1, 15), 1, date(2021, 12, 15)),
        (date(2022, 12, 15), 0, date(2022, 12, 15)),
    ],
)
def test_months_before_clamps_to_month_end(day, months, expected):
    assert months_before(day, months) == expected
