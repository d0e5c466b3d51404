"""Carrier and supplier scorecards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.columns import ROW_ID_COLUMNS, all_not_null
from pledgeline.operators.ranking import (
    histogram_quantile,
    rank_by_count,
    with_cumulative_weight,
)
from pledgeline.plans.business_days import read_calendar
from pledgeline.plans.facts import (
    BOUGHT_TO_ORDER,
    LATE_SUPPLY_FLAGS,
    distinct_lines,
    with_line_facts,
)
from pledgeline.plans.rules import BLOCKED_BY_SUPPLIER
from pledgeline.plans.run import DEFAULT_RUN, Run
from pledgeline.sources.scratch import checkpoint_rows
from pledgeline.sources.tables import read_table


def carrier_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return total, late and damaged container counts and transit times per carrier and shipping month.

    The median and 90th percentile of business days in transit are exact values computed from a histogram.
    """
    group_keys = ("nom_transporteur_agg", "ship_month")
    containers_df = (
        read_table(spark, source_dir, "staging_lines")
        .filter(all_not_null(("id_unique_contenant", "datetime_expedition")))
        .groupBy("id_unique_contenant", "nom_transporteur_agg")
        .agg(
            F.expr("min(datetime_expedition) AS shipped"),
            F.expr("max(datetime_livraison) AS arrived"),
            F.expr("max(retard_non_annule > 0) AS late"),
            F.expr("max(top_cause_tpt_avarie = 1) AS damaged"),
        )
    )
    transit_days = read_calendar(spark, source_dir).days_between(
        "date(shipped)", "date(arrived)"
    )
    histogram_df = containers_df.groupBy(
        "nom_transporteur_agg",
        F.expr("trunc(date(shipped), 'month') AS ship_month"),
        F.when(F.expr("arrived >= shipped"), transit_days).alias("transit"),
    ).agg(
        F.expr("count(*) AS containers"),
        F.expr("count_if(late) AS late"),
        F.expr("count_if(damaged) AS damaged"),
    )
    return (
        with_cumulative_weight(histogram_df, group_keys, "transit", "containers")
        .groupBy(*group_keys)
        .agg(
            F.sum("containers").alias("n_containers"),
            F.sum("late").alias("late_containers"),
            F.sum("damaged").alias("damaged_containers"),
            histogram_quantile("transit", 50).alias("median_transit"),
            histogram_quantile("transit", 90).alias("p90_transit"),
        )
    )


def supplier_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank suppliers by late receipts of bought-to-order goods and compute their cumulative share."""
    purchases_df = read_table(spark, source_dir, "staging_lines").filter(
        f"{BOUGHT_TO_ORDER} AND num_foucom IS NOT NULL"
    )
    is_supplier_blocked = (
        f"cod_blocage IS NOT NULL AND cause_stock_bloque = '{BLOCKED_BY_SUPPLIER}'"
    )
    receipts_df = distinct_lines(
        purchases_df,
        "num_foucom",
        F.expr("date_reception_entrepot IS NULL AS awaited"),
        F.expr(
            "datediff(date(date_reception_entrepot), date(date_livraison_entrepot_prevu)) AS days_late"
        ),
        F.expr(
            f"if({is_supplier_blocked}, coalesce(nb_jour_blocage, 0), 0) AS blocked_days"
        ),
    )
    suppliers_df = receipts_df.groupBy("num_foucom").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count_if(awaited) AS open_rows"),
        F.expr("count_if(days_late > 0) AS late_receipts"),
        F.expr("avg(days_late) FILTER (WHERE days_late > 0) AS mean_days_late"),
        F.expr("sum(blocked_days) AS blocked_days"),
    )
    return rank_by_count(
        checkpoint_rows(suppliers_df), "late_receipts", "late_rank", "running_share"
    )


def supply_late_signs(
    spark: SparkSession, source_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return distinct bought-to-order lines with at least one late-supply flag set, including every flag's value.

    A verdict reports only the first matching flag, but buyers need all of them to follow up with the supplier.
    """
    facts_df = with_line_facts(read_table(spark, source_dir, "staging_lines"), run)
    return distinct_lines(
        facts_df.filter(f"bought_to_order AND ({' OR '.join(LATE_SUPPLY_FLAGS)})"),
        *ROW_ID_COLUMNS,
        "num_foucom",
        *(F.expr(f"{flag} IS TRUE AS {flag}") for flag in LATE_SUPPLY_FLAGS),
    )
