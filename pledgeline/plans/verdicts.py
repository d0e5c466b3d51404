"""Compute order-level verdicts and build the published line table that includes them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.columns import ORDER_KEY
from pledgeline.functions.order_codes import published_order_id
from pledgeline.functions.text import sql_string_literal
from pledgeline.operators.groups import Groups
from pledgeline.plans.purchase_delay import Lookups, apply_with_skew_split
from pledgeline.plans.responsibility import (
    EVIDENCE_COLUMNS,
    assign_responsibility,
    classified_lines,
    select_responsibility_inputs,
)
from pledgeline.plans.rules import CUSTOMER_CHOICE
from pledgeline.plans.run import DEFAULT_RUN, Run
from pledgeline.sources.tables import read_table

LATE_MEASURE = "retard_non_annule_non_choix_client"
LATE_ORDER_ID = "id_unique_commande_non_annule_non_choix_client_en_retard"

# Column suffixes for the lateness thresholds: any delay, then more than one to five days late.
LATENESS_SUFFIXES = ("", "_j1", "_j2", "_j3", "_j4", "_j5")
LATENESS_INPUTS = tuple(f"retard_non_annule{suffix}" for suffix in LATENESS_SUFFIXES)

BY_CUSTOMER_CHOICE = f"responsabilite <=> {sql_string_literal(CUSTOMER_CHOICE)}"

VERDICT_INPUTS = ("top_retard_expedito", "top_annulation")
ORDER_FLAG_AGGREGATES = {
    "any_late": "max(top_retard_expedito <=> 1)",
    "any_cancelled": "max(top_annulation <=> 1)",
    "any_customer_choice": f"max({BY_CUSTOMER_CHOICE})",
}
PROMISE_BROKEN = "any_late AND NOT any_cancelled AND NOT any_customer_choice"


def order_verdicts(classified: DataFrame, **further: str) -> DataFrame:
    """Return one row per order with `ORDER_FLAG_AGGREGATES`, `promise_broken` and the SQL aggregates in `further`."""
    aggregates = (
        F.expr(f"{aggregate} AS {name}")
        for name, aggregate in (ORDER_FLAG_AGGREGATES | further).items()
    )
    return (
        classified.groupBy(*ORDER_KEY)
        .agg(*aggregates)
        .withColumn("promise_broken", F.expr(PROMISE_BROKEN))
    )


def lateness_measures(own_flags: bool = False) -> dict[str, str]:
    """Return SQL expressions for the six published lateness measures, excluding delays chosen by the customer.

    Each measure is the line's `retard_non_annule` when its threshold is exceeded, which is the value that
    existing reports sum. With `own_flags`, each measure uses its threshold's flag instead.
    """
    return {
        f"{LATE_MEASURE}{suffix}": (
            f"if({flag} > 0 AND NOT {BY_CUSTOMER_CHOICE}, {flag if own_flags else 'retard_non_annule'}, 0)"
        )
        for suffix, flag in zip(LATENESS_SUFFIXES, LATENESS_INPUTS)
    }


def build_published_rows(
    staging: DataFrame, lookups: Lookups, run: Run, own_flags: bool = False
) -> DataFrame:
    """Build the rows of the published table: all staging columns, then evidence, verdict and measures.

    Staging columns are packed into one struct for the shuffles, which Spark copies as a block of bytes
    instead of field by field. Rows outside the window are only needed as siblings, so their struct is null.
    """
    staging_struct = F.expr(
        f"if({run.in_window}, struct({', '.join(staging.columns)}), NULL) AS _staging"
    )
    lines = select_responsibility_inputs(staging, run, *VERDICT_INPUTS, staging_struct)
    flattened = apply_with_skew_split(
        lines, lookups, run, _with_order_verdict
    ).selectExpr(
        "_staging.*",
        "_staging.nb_ligne_commande AS nb_ligne_dans_cmd",
        *EVIDENCE_COLUMNS,
        "responsabilite",
        "_broken",
    )
    measures = {
        name: F.expr(measure) for name, measure in lateness_measures(own_flags).items()
    }
    order_id = published_order_id()
    order_id_columns = {
        "id_unique_commande": order_id,
        LATE_ORDER_ID: F.when(F.col("_broken"), order_id),
    }
    return flattened.withColumns(measures | order_id_columns).drop("_broken")


def promise_lines(
    spark: SparkSession, source_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Run the full promise job and return every column of the published table without writing it."""
    return build_published_rows(
        read_table(spark, source_dir, "staging_lines"),
        Lookups.read(spark, source_dir, run),
        run,
    )


def late_orders(
    spark: SparkSession, source_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return orders that missed their promise date and have no cancelled or customer-delayed lines."""
    verdicts = classified_lines(
        spark, source_dir, run, *VERDICT_INPUTS, per_order=order_verdicts
    )
    return verdicts.filter("promise_broken").select(
        *ORDER_KEY, published_order_id().alias("id_unique_commande")
    )


def _with_order_verdict(
    lines: DataFrame, groups: Groups, lookups: Lookups, run: Run
) -> DataFrame:
    with_order_flags = groups.with_totals(
        assign_responsibility(lines, groups, lookups, run),
        ORDER_KEY,
        **ORDER_FLAG_AGGREGATES,
    )
    return with_order_flags.selectExpr(
        "_staging", *EVIDENCE_COLUMNS, "responsabilite", f"{PROMISE_BROKEN} AS _broken"
    )
