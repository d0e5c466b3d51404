"""Suppliers' weekly delivery slots for customer orders.

The cadence table grows with stores and suppliers, not with orders, so it is joined as a lookup.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.columns import ROW_ID_COLUMNS
from pledgeline.functions.calendar import BusinessCalendar
from pledgeline.functions.text import parse_integer
from pledgeline.operators.groups import join_lookup
from pledgeline.plans.business_days import read_calendar
from pledgeline.plans.facts import BOUGHT_TO_ORDER, distinct_lines, with_deadlines
from pledgeline.sources.tables import read_table

CUSTOMER_ORDER_FLOW = "type_flux = 'CC'"

# Maps each weekday, Monday to Friday, to its delivery hour column.
DELIVERY_HOURS = {
    "lundi": "heure_liv__lundi",
    "mardi": "heure_liv__mardi___",
    "mercredi": "heure_liv__mercredi",
    "jeudi": "heure_liv__jeudi",
    "vendredi": "heure_liv__vendredi",
}

ROUTE_KEY = ("magasin", "code_fournisseur")


def delivery_days(cadence: DataFrame) -> DataFrame:
    """Return one row per distinct customer-order cadence, with a 0/1 flag for each weekday and their sum."""
    flags = {
        f"cadence_{day}": f"if({hour_col} <> 0, 1, 0)"
        for day, hour_col in DELIVERY_HOURS.items()
    }
    return (
        cadence.filter(CUSTOMER_ORDER_FLOW)
        .distinct()
        .selectExpr(
            *ROUTE_KEY,
            *(f"{flag} AS {name}" for name, flag in flags.items()),
            f"{' + '.join(flags.values())} AS nb_cadence_semaine",
        )
    )


def join_cadence_to_late_lines(
    lines: DataFrame, cadence: DataFrame, cadence_row_count: int | None = None
) -> DataFrame:
    """Left-join late lines to each cadence of their store and supplier. Other lines are kept, with nulls."""
    return _join_route(
        lines, cadence, "if(retard_non_annule = 1, num_foucom, NULL)", cadence_row_count
    )


def late_line_cadence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every distinct line, adding the supplier's weekly delivery days to late lines."""
    staging = read_table(spark, source_dir, "staging_lines")
    lines = distinct_lines(staging, *ROW_ID_COLUMNS, "num_foucom", "retard_non_annule")
    return join_cadence_to_late_lines(
        lines, delivery_days(read_table(spark, source_dir, "supplier_cadence"))
    )


def next_supplier_slot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the supplier's first delivery slot after each distinct bought-to-order line was placed.

    All cadences of a route are aggregated into one bitmask of hours per weekday, so a line joins to a
    single row and has just six candidates: later the same day, and each weekday's next business date.
    """
    cadence = read_table(spark, source_dir, "supplier_cadence").filter(
        CUSTOMER_ORDER_FLOW
    )
    hour_masks = cadence.groupBy(*ROUTE_KEY).agg(
        *(
            F.expr(
                f"bit_or(if({hour_col} BETWEEN 1 AND 23, shiftleft(1, {hour_col}), 0)) AS {day}"
            )
            for day, hour_col in DELIVERY_HOURS.items()
        )
    )
    bought_to_order = with_deadlines(
        read_table(spark, source_dir, "staging_lines").filter(BOUGHT_TO_ORDER)
    )
    lines = _join_route(
        distinct_lines(bought_to_order, *ROW_ID_COLUMNS, "num_foucom", "created_at"),
        hour_masks,
        "num_foucom",
    )
    return lines.select(
        *ROW_ID_COLUMNS,
        "num_foucom",
        _first_delivery_slot(read_calendar(spark, source_dir)).alias("next_slot"),
    )


def _join_route(
    lines: DataFrame,
    cadence: DataFrame,
    supplier_expr: str,
    cadence_row_count: int | None = None,
) -> DataFrame:
    keyed_lines = lines.withColumns(
        dict(zip(ROUTE_KEY, (parse_integer("num_ett"), F.expr(supplier_expr))))
    )
    return join_lookup(
        keyed_lines, cadence, ROUTE_KEY, "left", most_rows=cadence_row_count
    ).drop(*ROUTE_KEY)


def _first_delivery_slot(calendar: BusinessCalendar) -> Column:
    def earliest_slot_on(day: Column, hour_mask: str) -> Column:
        lowest_set_bit = f"bit_count(nullif({hour_mask} & -{hour_mask}, 0) - 1)"
        return day.cast("timestamp_ntz") + F.expr(
            f"make_dt_interval(0, {lowest_set_bit})"
        )

    created_date = "date(created_at)"
    remaining_hours_mask = f"(get(array({', '.join(DELIVERY_HOURS)}), weekday({created_date})) & shiftleft(-2, hour(created_at)))"
    return F.least(
        earliest_slot_on(
            F.when(calendar.is_business_day(created_date), F.expr(created_date)),
            remaining_hours_mask,
        ),
        *(
            earliest_slot_on(calendar.next_open_weekday(created_date, weekday), day)
            for weekday, day in enumerate(DELIVERY_HOURS)
        ),
    )
