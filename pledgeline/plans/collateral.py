"""Collateral damage: order lines delayed by a late sibling line in the same warehouse release.

A *culprit* is a late bought-to-order line with a fault. A *victim* is a line of another stock type
that was released late together with a culprit on a different line number.

Victims are never joined to culprits. A release has a culprit on another line if and only if its
minimum or maximum culprit line number differs from the victim's, so two aggregates per release are
enough and the cost stays linear in the size of an order.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.columns import LINE_NUMBER, ORDER_KEY, ORDER_KEY_BY_NUMBER, all_not_null
from pledgeline.operators.distinct import ROW_DIGEST, row_digest
from pledgeline.operators.groups import MAX_LOOKUP_ROWS, Groups, transform_by_group_size
from pledgeline.plans.facts import LATE_SUPPLY_FLAGS, with_line_facts
from pledgeline.plans.purchase_delay import (
    DELAY_INPUTS,
    Lookups,
    apply_with_skew_split,
    with_purchase_delay,
)
from pledgeline.plans.run import DEFAULT_RUN, Run
from pledgeline.sources.schemas import STAGING_COLUMNS
from pledgeline.sources.tables import read_table

RELEASE_KEY = (*ORDER_KEY, "code_entrepot", "date_generation_do")
ORDERED_ARTICLE_KEY = (*ORDER_KEY, "num_art")
LABELLED_ARTICLE_KEY = (*ORDERED_ARTICLE_KEY, "numero_contenant")

SUPPLY_FLAG = "cause_dmg_coll_rupt_asso"
IT_FLAG = "it_dommage_collateral"

IT_FAULT_FLAGS = (
    "cause_it_date_oms",
    "cause_it_sourced",
    "top_back_ordered",
    "cause_appro_produit_sur_stock",
)

# Row-level indicators of a line's role in a release, computed in the scan stage. The lambda also makes
# Spark's codegen split that large projection into many short methods; as one long method, the JVM would
# not JIT-compile it and it would run about four times slower.
ROLES = {
    "held_up": f"released_late AND NOT bought_to_order AND {all_not_null((*ORDER_KEY, 'code_entrepot'))}",
    "late_purchase": "bought_to_order AND retard_non_annule = 1",
    "supply_fault": " OR ".join(LATE_SUPPLY_FLAGS),
    "it_fault": f"exists(array({', '.join(IT_FAULT_FLAGS)}), flag -> flag = 1)",
    "allocation_lag": "int(sign(allocation_hours))",
}


@dataclass(frozen=True)
class DamageRule:
    """One cause of collateral delay, as SQL conditions on the culprit (`fault`) and its sibling (`victim`)."""

    name: str
    fault: str
    victim: str = "true"

    @property
    def culprit(self) -> str:
        return f"late_purchase AND ({self.fault})"


LATE_SUPPLY = DamageRule("supply", "supply_fault OR slow_purchase")
SUPPLY_DAMAGE = {SUPPLY_FLAG: [LATE_SUPPLY]}
IT_DAMAGE = {
    IT_FLAG: [
        DamageRule("it", "it_fault"),
        DamageRule("allocation", "allocation_lag > 0", victim="allocation_lag = 0"),
    ]
}


def select_sibling_inputs(
    staging: DataFrame, run: Run, *extra_cols: str | Column
) -> DataFrame:
    """Select the columns needed for purchase delays and collateral damage, plus `extra_cols`."""
    column_names = (
        *DELAY_INPUTS,
        *RELEASE_KEY,
        *LABELLED_ARTICLE_KEY,
        *(name for name in extra_cols if isinstance(name, str)),
    )
    return with_line_facts(staging, run).select(
        *dict.fromkeys(column_names),
        *(F.expr(f"{expr} AS {name}") for name, expr in ROLES.items()),
        *(column for column in extra_cols if isinstance(column, Column)),
    )


def with_slow_purchases(
    lines: DataFrame, groups: Groups, lookups: Lookups, run: Run
) -> DataFrame:
    """Add each line's purchase delay, and whether any line with the same order and article has a delayed purchase."""
    with_delays = with_purchase_delay(lines, groups, lookups, run, gather=True)
    if lookups.cadence_rows > MAX_LOOKUP_ROWS:
        # The cadence table was too large to broadcast, so the join's shuffle lost the partitioning by order.
        with_delays = groups.gather(with_delays)
    return groups.with_totals(
        with_delays,
        ORDERED_ARTICLE_KEY,
        slow_purchase="max(cause_dispo_retard_oa > 0 AND num_art IS NOT NULL)",
    )


def with_damage_flags(
    lines: DataFrame, groups: Groups, rules_by_flag: Mapping[str, Sequence[DamageRule]]
) -> DataFrame:
    """Add a 0/1 flag per damage type, set on all rows that share a victim's order, article and container label."""
    culprit_line_bounds = {
        f"_{agg}_{rule.name}": f"{agg}(if({rule.culprit}, {LINE_NUMBER}, NULL))"
        for rules in rules_by_flag.values()
        for rule in rules
        for agg in ("min", "max")
    }

    def build_victim_condition(rule: DamageRule) -> str:
        return f"({rule.victim} AND (_min_{rule.name} <> {LINE_NUMBER} OR _max_{rule.name} <> {LINE_NUMBER}))"

    flags = {
        flag: f"max(if(held_up AND num_art IS NOT NULL AND ({' OR '.join(map(build_victim_condition, rules))}), 1, 0))"
        for flag, rules in rules_by_flag.items()
    }
    with_bounds = groups.with_totals(lines, RELEASE_KEY, **culprit_line_bounds)
    return groups.with_totals(with_bounds, LABELLED_ARTICLE_KEY, **flags).drop(
        *culprit_line_bounds
    )


def collateral_supply(
    spark: SparkSession, source_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return every article and container of each order, flagged if delayed by a sibling line's late supply."""

    def flag_supply_damage(
        lines: DataFrame, groups: Groups, lookups: Lookups, run: Run
    ) -> DataFrame:
        flagged = with_damage_flags(
            with_slow_purchases(lines, groups, lookups, run), groups, SUPPLY_DAMAGE
        )
        return flagged.select(
            *ORDER_KEY,
            "type_reservation",
            "num_art",
            "id_unique_contenant",
            SUPPLY_FLAG,
        ).distinct()

    lines = select_sibling_inputs(
        read_table(spark, source_dir, "staging_lines"), run, "type_reservation"
    )
    return apply_with_skew_split(
        lines, Lookups.read(spark, source_dir, run), run, flag_supply_damage
    )


def collateral_it(
    spark: SparkSession, source_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return every article and container of each order, flagged if delayed by an IT fault on a sibling line."""

    def flag_it_damage(lines: DataFrame, groups: Groups) -> DataFrame:
        flagged = with_damage_flags(groups.gather(lines), groups, IT_DAMAGE)
        return flagged.select(
            *ORDER_KEY,
            "type_reservation",
            "num_art",
            "numero_contenant",
            "id_unique_contenant",
            IT_FLAG,
        ).distinct()

    staging = read_table(spark, source_dir, "staging_lines")
    return transform_by_group_size(
        select_sibling_inputs(staging, run, "type_reservation"),
        ORDER_KEY_BY_NUMBER,
        flag_it_damage,
    )


def culprit_supplier_impact(
    spark: SparkSession, source_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Count each supplier's culprit rows, the sibling rows they delayed and the affected orders.

    The counts need no self-join. A culprit affects all delayed rows in its release except those on its
    own line, so a supplier with culprits on two lines affects all of them.
    """

    def aggregate_by_release(
        lines: DataFrame, groups: Groups, lookups: Lookups, run: Run
    ) -> DataFrame:
        candidates = (
            with_slow_purchases(lines, groups, lookups, run)
            .selectExpr(
                *RELEASE_KEY,
                LINE_NUMBER,
                "num_foucom",
                ROW_DIGEST,
                "held_up",
                f"{LATE_SUPPLY.culprit} AS culprit",
            )
            .filter(f"(held_up OR culprit) AND {LINE_NUMBER} IS NOT NULL")
            .distinct()
        )
        candidates = groups.with_totals(
            candidates, (*RELEASE_KEY, LINE_NUMBER), waiting_on_line="count_if(held_up)"
        )
        candidates = groups.with_totals(
            candidates, RELEASE_KEY, waiting="count_if(held_up)"
        )
        excluded_count = (
            f"if(min({LINE_NUMBER}) = max({LINE_NUMBER}), max(waiting_on_line), 0)"
        )
        return (
            candidates.filter("culprit AND waiting > waiting_on_line")
            .groupBy(*RELEASE_KEY, "num_foucom")
            .agg(
                F.expr("count(*) AS culprit_rows"),
                F.expr(f"max(waiting) - {excluded_count} AS victim_rows"),
            )
        )

    lines = select_sibling_inputs(
        read_table(spark, source_dir, "staging_lines"), run, row_digest(STAGING_COLUMNS)
    )
    return (
        apply_with_skew_split(
            lines, Lookups.read(spark, source_dir, run), run, aggregate_by_release
        )
        .groupBy("num_foucom")
        .agg(
            F.sum("culprit_rows").alias("culprit_rows"),
            F.sum("victim_rows").alias("victim_rows"),
            F.count_distinct(*ORDER_KEY).alias("n_orders"),
        )
    )
