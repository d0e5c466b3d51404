"""Compute each line's delay until its first reservation and check it against the supplier's allowance."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.columns import LINE_NUMBER, PACKED_ARTICLE_KEY
from pledgeline.functions.calendar import BusinessCalendar
from pledgeline.operators.groups import Groups, GroupSizes, transform_by_group_size
from pledgeline.operators.merge import KeySet
from pledgeline.plans.business_days import read_calendar
from pledgeline.plans.cadence import (
    ROUTE_KEY,
    delivery_days,
    join_cadence_to_late_lines,
)
from pledgeline.plans.reservations import Snapshots, first_reservation_times
from pledgeline.plans.run import DEFAULT_RUN, Run
from pledgeline.session import run_concurrently
from pledgeline.sources.scratch import materialize
from pledgeline.sources.tables import read_table

# The order system has no order date to join on, so a reused order number matches across dates.
RESERVED_ORDER_KEY = ("num_cmd", "num_ett")
RESERVED_LINE_KEY = (*RESERVED_ORDER_KEY, LINE_NUMBER, "num_art")

DELAY_INPUTS = (*PACKED_ARTICLE_KEY, LINE_NUMBER, "num_foucom", "retard_non_annule")
DELAY_COLUMNS = ("delai_oa_cc", "cause_dispo_retard_oa")

# Reservations made in this hour come from the nightly batch and count towards the previous business day.
NIGHTLY_RUN_HOUR = 6

# Allowed purchase delay in business days, for suppliers with one delivery a week and for all others.
WEEKLY_ALLOWANCE_DAYS = 5
DEFAULT_ALLOWANCE_DAYS = 3


@dataclass(frozen=True)
class Lookups:
    """Lookup data that the promise job uses to enrich staging rows."""

    reservations: DataFrame
    cadence: DataFrame
    cadence_rows: int
    calendar: BusinessCalendar
    is_computed: bool = False

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        source_dir: str,
        run: Run,
        only_for: KeySet | None = None,
    ) -> "Lookups":
        """Load the lookups for all orders, or only for those in `only_for`."""
        snapshots = Snapshots.read(spark, source_dir)
        if only_for is not None:
            snapshots = snapshots.for_orders(only_for)
        cadence = delivery_days(
            read_table(spark, source_dir, "supplier_cadence")
        ).select(*ROUTE_KEY, "nb_cadence_semaine")
        reservation_times, calendar, cadence_row_count = run_concurrently(
            spark,
            lambda: first_reservation_times(snapshots, run),
            lambda: read_calendar(spark, source_dir),
            cadence.count,
        )
        reservations = reservation_times.selectExpr(
            "num_cc AS num_cmd",
            "lpad(string(num_mag), 3, '0') AS num_ett",
            f"num_lig_cc AS {LINE_NUMBER}",
            "num_art",
            "date(date_rattachement_oa) AS reserved_on",
            f"hour(date_rattachement_oa) = {NIGHTLY_RUN_HOUR} AS reserved_overnight",
        )
        return cls(
            reservations.distinct(), cadence.distinct(), cadence_row_count, calendar
        )

    def computed(self) -> "Lookups":
        """Return the lookups with reservations materialized for reuse across runs or batches."""
        return (
            self
            if self.is_computed
            else replace(
                self, reservations=materialize(self.reservations), is_computed=True
            )
        )


def apply_with_skew_split(
    lines: DataFrame,
    lookups: Lookups,
    run: Run,
    transform: Callable[[DataFrame, Groups, Lookups, Run], DataFrame],
) -> DataFrame:
    """Apply `transform` separately to non-skewed and skewed orders, each with their matching reservations.

    An order's lines and reservations are co-located in one task, so both count towards its size.
    """
    lookups = lookups.computed()
    order_keys = lines.select(*RESERVED_ORDER_KEY).union(
        lookups.reservations.select(*RESERVED_ORDER_KEY)
    )
    order_sizes = GroupSizes(order_keys, RESERVED_ORDER_KEY)
    results = (
        transform(df, groups, replace(lookups, reservations=reservations), run)
        for (df, groups), (reservations, _) in zip(
            order_sizes.split(lines), order_sizes.split(lookups.reservations)
        )
    )
    return reduce(DataFrame.unionByName, results)


def with_purchase_delay(
    lines: DataFrame, groups: Groups, lookups: Lookups, run: Run, gather: bool = False
) -> DataFrame:
    """Add the delay in business days and its cause code, with one row per matching reservation day and cadence.

    The delay of an unreserved line is measured up to the run date. The cause is 0 if the delay is within
    the allowance or the supplier has no delivery day. Otherwise it is 1 for a weekly supplier, 2 for
    a more frequent one and 3 if the cadence is unknown. Duplicate lines are not guaranteed to be preserved.
    With `gather`, the shuffle for the reservation join also co-locates the rows of each group.
    """
    lines = groups.thin_copies(lines, RESERVED_LINE_KEY)
    if gather:
        joined = groups.gather_with(lines, lookups.reservations, RESERVED_LINE_KEY)
    else:
        joined = groups.join(lines, lookups.reservations, RESERVED_LINE_KEY, "left")
    delay_days = lookups.calendar.days_between(
        "date_cre_cmd", f"coalesce(reserved_on, {run.today})"
    )
    allowance_days = (
        f"if(nb_cadence_semaine = 1, {WEEKLY_ALLOWANCE_DAYS}, {DEFAULT_ALLOWANCE_DAYS})"
    )
    cadence_class = "nvl2(nb_cadence_semaine, least(nb_cadence_semaine, 2), 3)"
    return (
        join_cadence_to_late_lines(joined, lookups.cadence, lookups.cadence_rows)
        .withColumn("delai_oa_cc", delay_days - F.expr("if(reserved_overnight, 1, 0)"))
        .withColumn(
            "cause_dispo_retard_oa",
            F.expr(f"if(delai_oa_cc > {allowance_days}, {cadence_class}, 0)"),
        )
        .drop("reserved_on", "reserved_overnight", "nb_cadence_semaine")
    )


def oa_delay_cause(
    spark: SparkSession, source_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the distinct purchase delays and causes per order, container and article."""
    lookups = Lookups.read(spark, source_dir, run)
    lines = read_table(spark, source_dir, "staging_lines").select(*DELAY_INPUTS)
    delays = transform_by_group_size(
        lines,
        RESERVED_LINE_KEY,
        lambda df, groups: with_purchase_delay(df, groups, lookups, run),
    )
    return delays.select(*PACKED_ARTICLE_KEY, *DELAY_COLUMNS).distinct()


def oa_delay_all_stores(
    spark: SparkSession, source_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Aggregate purchase delays by store and cause, using reservations from all stores."""
    return (
        oa_delay_cause(spark, source_dir, replace(run, store=None))
        .groupBy("num_ett", "cause_dispo_retard_oa")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("delai_oa_cc").alias("min_delay"),
            F.max("delai_oa_cc").alias("max_delay"),
            F.sum("delai_oa_cc").alias("total_delay"),
        )
    )
