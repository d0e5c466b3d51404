"""Reports on lines awaiting a purchase, reservation changes, and orders linked by shared purchases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.columns import all_not_null
from pledgeline.operators.components import connected_components
from pledgeline.operators.groups import join_on, with_group_aggregates
from pledgeline.operators.sequences import summarize_value_changes
from pledgeline.plans.business_days import read_calendar
from pledgeline.plans.facts import BOUGHT_TO_ORDER, NOT_CANCELLED
from pledgeline.plans.reservations import (
    OMS_LINE_KEY,
    STORE_LINE_KEY,
    reserved_store_lines,
    store_lines,
    with_typed_ids,
)
from pledgeline.plans.run import DEFAULT_RUN, Run
from pledgeline.sources.scratch import materialize
from pledgeline.sources.tables import read_table

PURCHASE_PREFIX = "OA"


def unreserved_line_aging(
    spark: SparkSession, source_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Count the store's open, unreserved bought-to-order lines per supplier, bucketed by age in business days."""
    open_lines_df = (
        store_lines(spark, source_dir, run)
        .filter(
            f"{BOUGHT_TO_ORDER} AND datetime_expedition IS NULL AND {NOT_CANCELLED}"
        )
        .select(*STORE_LINE_KEY, "date_cre_cmd", "num_foucom")
        .distinct()
    )
    return (
        join_on(
            open_lines_df,
            reserved_store_lines(spark, source_dir, run),
            STORE_LINE_KEY,
            "left_anti",
        )
        .withColumn(
            "age",
            read_calendar(spark, source_dir).days_between("date_cre_cmd", run.today),
        )
        .groupBy("num_foucom")
        .agg(
            F.expr("count_if(age <= 3) AS age_0_3"),
            F.expr("count_if(age IN (4, 5)) AS age_4_5"),
            F.expr("count_if(age > 5) AS age_over_5"),
            F.expr("max(age) AS max_age"),
        )
    )


def reservation_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order lines whose reservation moved between inventory objects, with the first and last object."""
    reservations_df = with_typed_ids(
        read_table(spark, source_dir, "oms_allocations")
    ).filter(all_not_null((*OMS_LINE_KEY, "a_createddate", "a_invobjectid")))
    return summarize_value_changes(
        reservations_df, OMS_LINE_KEY, "a_createddate", "a_invobjectid"
    ).selectExpr(
        *OMS_LINE_KEY,
        "n_changes AS n_moves",
        "n_values AS n_objects",
        "first_value AS first_object",
        "first_at",
        "last_value AS last_object",
        "last_at",
    )


def purchase_linked_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find connected components of orders that share supplier purchases, directly or transitively.

    Instead of linking orders pairwise, each order gets an edge to the purchase's lowest order ID.
    The purchase is counted once, on that order.
    """
    allocations_df = (
        with_typed_ids(read_table(spark, source_dir, "oms_allocations"))
        .filter(
            f"startswith(a_invobjectid, '{PURCHASE_PREFIX}') AND order_id IS NOT NULL"
        )
        .select("a_invobjectid", "order_id")
    )
    edges_df = materialize(
        with_group_aggregates(allocations_df, ["a_invobjectid"], leader="min(order_id)")
        .distinct()
        .drop("a_invobjectid")
    )
    components_df = connected_components(
        edges_df, "order_id", "leader"
    ).withColumnRenamed("node", "order_id")
    orders_df = edges_df.groupBy("order_id").agg(
        F.expr("count_if(order_id = leader) AS purchases")
    )
    members_df = join_on(orders_df, components_df, ["order_id"], "left").selectExpr(
        "order_id", "coalesce(component, order_id) AS group_id", "purchases"
    )
    totals_df = with_group_aggregates(
        members_df,
        ["group_id"],
        group_orders="count(*)",
        group_purchases="sum(purchases)",
    )
    return totals_df.drop("purchases")
