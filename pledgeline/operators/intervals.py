"""Daily totals over date intervals, without exploding each interval into one row per day."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_open_totals(
    df: DataFrame,
    keys: Sequence[str],
    opens: str,
    closes: str,
    last_day: date,
    **measures: str,
) -> DataFrame:
    """Count open intervals (`n_open`) and sum each of their `measures`, per group and `day` up to `last_day`.

    An interval runs from `opens` (inclusive) to `closes` (exclusive); a null `closes` means it is still
    open. Days with no open interval are omitted. Each interval becomes one positive and one negative
    delta. These are summed per day before any window, so a group has at most one row per date.
    """
    end_exclusive = f"date_add(DATE'{last_day}', 1)"
    measures = {"n_open": "1L", **measures}
    intervals = df.selectExpr(
        *keys,
        f"{opens} AS _opens",
        f"least({closes}, {end_exclusive}) AS _closes",
        *(f"{expr} AS {name}" for name, expr in measures.items()),
    ).filter("_opens < _closes")
    daily_deltas = (
        intervals.selectExpr(
            *keys, *measures, "stack(2, _opens, 1, _closes, -1) AS (_day, _sign)"
        )
        .groupBy(*keys, "_day")
        .agg(*(F.expr(f"sum(_sign * {name}) AS {name}") for name in measures))
    )
    day_window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY _day)"
    running_totals = daily_deltas.selectExpr(
        *keys,
        "_day",
        f"lead(_day) {day_window} AS _next",
        *(f"sum({name}) {day_window} AS {name}" for name in measures),
    )
    return running_totals.filter("n_open > 0").selectExpr(
        *keys, "explode(sequence(_day, date_sub(_next, 1))) AS day", *measures
    )
