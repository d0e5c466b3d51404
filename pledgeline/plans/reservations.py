"""Find each order line's earliest stock reservation in the order system's three snapshot tables.

Null reservation timestamps sort first, and all ties are kept. The earliest timestamps are computed first,
with one row per distinct line, and then joined back to the tied reservations. This avoids join fan-out
when a line has both many snapshots and many partial reservations.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.columns import LINE_NUMBER, all_not_null
from pledgeline.functions.order_codes import (
    CODE,
    CODE_NUMBER,
    CODE_STORE,
    CODE_UNIT,
    EXCLUDED_CODES,
)
from pledgeline.functions.text import (
    parse_integer,
    parse_rounded_integer,
    sql_string_literal,
)
from pledgeline.operators.groups import Groups, GroupSizes
from pledgeline.operators.merge import KeySet
from pledgeline.plans.run import DEFAULT_RUN, Run
from pledgeline.session import run_concurrently
from pledgeline.sources.tables import read_table

OMS_LINE_KEY = ("order_id", "line_id")
KIT_COMPONENT = "contains(tc_po_line_id, ':')"

# Business key of a line entry. An entry can reappear under new ids; its earliest reservation is taken across all of them.
ENTRY_KEY = ("created_dttm", CODE, "tc_po_line_id")

# Join key between staging and order-system lines within a single store.
STORE_LINE_KEY = ("num_cmd", LINE_NUMBER, "num_art")


@dataclass(frozen=True)
class Snapshots:
    """The order system's allocations, order lines and order headers."""

    allocations: DataFrame
    lines: DataFrame
    orders: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> "Snapshots":
        """Read the three snapshot tables from `source_dir`."""
        tables = ("oms_allocations", "oms_order_lines", "oms_orders")
        return cls(*(read_table(spark, source_dir, table) for table in tables))

    def for_orders(self, order_keys: KeySet) -> "Snapshots":
        """Filter the snapshots to the given order numbers to reduce shuffle in a small refresh."""
        orders_with_number = self.orders.withColumn(
            "num_cmd", parse_integer(CODE_NUMBER)
        )
        order_ids = KeySet(
            order_keys.matching_on(orders_with_number, ["num_cmd"]),
            ["purchase_orders_id"],
        )
        allocations = self.allocations.withColumn(
            "purchase_orders_id", parse_integer("a_orderid")
        )
        return Snapshots(
            order_ids.matching(allocations).drop("purchase_orders_id"),
            order_ids.matching(self.lines),
            order_ids.matching(self.orders),
        )


def with_typed_ids(allocations: DataFrame) -> DataFrame:
    """Add each allocation's order and line ids as integers. Malformed values become null."""
    return allocations.withColumns(
        {
            "order_id": parse_integer("a_orderid"),
            "line_id": parse_integer("a_orderlineid"),
        }
    )


def earliest_reservations(snapshots: Snapshots, run: Run) -> DataFrame:
    """Return each entry's earliest reservations and inventory object ids, unparsed. May contain duplicates."""
    granted_allocations = _filter_granted_allocations(snapshots.allocations, run)
    join_key = (*OMS_LINE_KEY, "a_createddate")
    earliest_lines, group_sizes = run_concurrently(
        granted_allocations.sparkSession,
        lambda: _earliest_lines_per_entry(snapshots, run),
        lambda: GroupSizes(granted_allocations, join_key),
    )
    joined = group_sizes.join(
        granted_allocations, earliest_lines, join_key, nulls_match=True
    )
    return joined.select(*ENTRY_KEY, "sku", "a_createddate", "a_invobjectid")


def parse_reservations(reservations: DataFrame) -> DataFrame:
    """Parse the earliest reservations' codes and numeric strings into typed columns, then deduplicate."""
    return _cast_reservation_columns(
        reservations, "a_invobjectid AS numero_reservation"
    ).distinct()


def first_reservation_times(snapshots: Snapshots, run: Run) -> DataFrame:
    """Return `first_reservation` without the inventory object id, so a plain aggregation suffices. May contain duplicates."""
    return _cast_reservation_columns(_earliest_lines_per_entry(snapshots, run))


def store_lines(spark: SparkSession, source_dir: str, run: Run) -> DataFrame:
    """Read the staging rows of the run's store for orders created on or after `run.history_start`."""
    if run.store is None:
        raise ValueError(
            "comparing staging with the order system needs a run for one store"
        )
    staging = read_table(spark, source_dir, "staging_lines")
    return staging.filter(
        f"num_ett = {sql_string_literal(run.store)} AND date_cre_cmd >= DATE'{run.history_start}'"
    )


def reserved_store_lines(spark: SparkSession, source_dir: str, run: Run) -> DataFrame:
    """Return the first reservation timestamps using staging column names. May contain duplicates."""
    return first_reservation_times(Snapshots.read(spark, source_dir), run).selectExpr(
        "num_cc AS num_cmd",
        f"num_lig_cc AS {LINE_NUMBER}",
        "num_art",
        "date_rattachement_oa",
    )


def first_reservation(
    spark: SparkSession, source_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the earliest stock reservation for each order line in the run's store.

    Simulations, kit components and requests that reserved no stock are excluded.
    """
    return parse_reservations(
        earliest_reservations(Snapshots.read(spark, source_dir), run)
    )


def _filter_granted_allocations(allocations: DataFrame, run: Run) -> DataFrame:
    """Return the allocations in the run's history that reserved stock and have valid order and line ids."""
    granted_allocations = with_typed_ids(
        allocations.filter(f"{run.in_history} AND a_invobjectid IS NOT NULL")
    )
    return granted_allocations.select(
        *OMS_LINE_KEY, "a_createddate", "a_invobjectid"
    ).filter(all_not_null(OMS_LINE_KEY))


def _earliest_lines_per_entry(snapshots: Snapshots, run: Run) -> DataFrame:
    """Return the distinct in-scope lines reserved earliest for each entry, with the reservation timestamp."""
    earliest_time = F.expr(
        "if(count(a_createddate) = count(*), min(a_createddate), NULL) AS a_createddate"
    )
    earliest_per_line = (
        _filter_granted_allocations(snapshots.allocations, run)
        .groupBy(*OMS_LINE_KEY)
        .agg(earliest_time)
    )
    order_codes = _order_codes_in_scope(snapshots.orders, run)
    top_level_lines = snapshots.lines.filter(
        f"{run.in_history} AND NOT {KIT_COMPONENT}"
    ).selectExpr(
        "purchase_orders_id AS order_id",
        "purchase_orders_line_item_id AS line_id",
        "tc_po_line_id",
        "created_dttm",
        "sku",
    )

    def join_codes_and_times(df: DataFrame, groups: Groups) -> DataFrame:
        return groups.join(
            groups.join(groups.gather(df).distinct(), order_codes, ["order_id"]),
            earliest_per_line,
            OMS_LINE_KEY,
        )

    def filter_earliest(df: DataFrame, groups: Groups) -> DataFrame:
        # Wrap the timestamp in a struct so that nulls sort first; a plain min() would ignore them.
        with_min_time = groups.with_totals(
            groups.gather(df), ENTRY_KEY, _first="min(struct(a_createddate))"
        )
        return with_min_time.filter("a_createddate <=> _first.a_createddate").drop(
            "_first"
        )

    order_sizes, entry_sizes = run_concurrently(
        top_level_lines.sparkSession,
        lambda: GroupSizes(top_level_lines, ["order_id"]),
        lambda: GroupSizes(top_level_lines, ["created_dttm", "tc_po_line_id"]),
    )
    return entry_sizes.apply(
        order_sizes.apply(top_level_lines, join_codes_and_times), filter_earliest
    )


def _order_codes_in_scope(orders: DataFrame, run: Run) -> DataFrame:
    conditions = [
        run.in_history,
        f"num_bu = {sql_string_literal(run.business_unit)}",
        *(f"NOT {exclusion}" for exclusion in EXCLUDED_CODES.values()),
    ]
    if run.store is not None:
        conditions.append(f"{CODE_STORE} = {sql_string_literal(run.store)}")
    return (
        orders.filter(" AND ".join(conditions))
        .selectExpr("purchase_orders_id AS order_id", CODE)
        .distinct()
    )


def _cast_reservation_columns(reservations: DataFrame, *extra_exprs: str) -> DataFrame:
    return reservations.select(
        F.expr(f"{CODE_UNIT} AS num_bu"),
        parse_integer(CODE_STORE).alias("num_mag"),
        parse_integer(CODE_NUMBER).alias("num_cc"),
        parse_rounded_integer("tc_po_line_id").alias("num_lig_cc"),
        F.expr("created_dttm AS date_creation"),
        parse_integer("sku").alias("num_art"),
        F.expr("a_createddate AS date_rattachement_oa"),
        *map(F.expr, extra_exprs),
    )
