"""Rule diagnostics and impact analysis for changes to the rules or the input data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.columns import LINE, all_not_null
from pledgeline.loads.staging import apply_updates
from pledgeline.operators.rule_list import Rule, RuleList, first_matching_label
from pledgeline.plans.purchase_delay import Lookups
from pledgeline.plans.responsibility import (
    EVIDENCE_COLUMNS,
    OWN_MATCHES,
    classified_rows,
    classify_lines,
)
from pledgeline.plans.rules import FORMER_GRACE_MINUTES, with_cutoff_grace
from pledgeline.plans.run import DEFAULT_RUN, FOLLOW_UP_RUN, Run
from pledgeline.session import run_concurrently
from pledgeline.sources.tables import read_table


def with_retired_rules(rule_list: RuleList) -> RuleList:
    """Restore two retired rules and the former precedence of late pickups over messaging errors."""
    return (
        rule_list.insert_after(
            6, Rule(36, "IT - Lignes au statut Sourced", "cause_it_sourced = 1")
        )
        .insert_after(
            16,
            Rule(
                37,
                "APPRO- Cause Appro produit sur stock",
                "cause_appro_produit_sur_stock = 1",
            ),
        )
        .require((26, 27, 28), "top_cause_tpt_delai_prise_en_charge = 0")
    )


def count_rule_transitions(
    spark: SparkSession, source_dir: str, run: Run, other_rules: RuleList
) -> DataFrame:
    """Count rows per pair of `rule_no` (from the run's rules) and `other_rule_no` (from `other_rules`).

    Both rule lists are evaluated in a single pass over the same evidence.
    """
    classified_df = classified_rows(
        spark, source_dir, run, other_rules.own_matches().alias("other_matches")
    )
    other_rule_no = other_rules.winner("other_matches").alias("other_rule_no")
    return classified_df.groupBy("rule_no", other_rule_no).agg(
        F.count("*").alias("n_rows")
    )


def cutoff_grace_comparison(
    spark: SparkSession,
    source_dir: str,
    run: Run = DEFAULT_RUN,
    grace_minutes: int = FORMER_GRACE_MINUTES,
) -> DataFrame:
    """Count rows per rule transition when shipments get a grace period of `grace_minutes` after the cutoff."""
    transitions_df = count_rule_transitions(
        spark, source_dir, run, with_cutoff_grace(run.rules, grace_minutes)
    )
    return transitions_df.withColumnRenamed("other_rule_no", "grace_rule_no")


def retired_rules_comparison(
    spark: SparkSession,
    source_dir: str,
    run: Run = DEFAULT_RUN,
    edited_rules: RuleList | None = None,
) -> DataFrame:
    """Count rows per label transition under `edited_rules`, which defaults to restoring the retired rules."""
    edited_rules = edited_rules or with_retired_rules(run.rules)
    return (
        count_rule_transitions(spark, source_dir, run, edited_rules)
        .groupBy(
            run.rules.label_of("rule_no").alias("responsabilite"),
            edited_rules.label_of("other_rule_no").alias("edited_responsabilite"),
        )
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def rule_shadowing(
    spark: SparkSession, source_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return each rule's match count, first-match count, and the higher-priority rule that shadows it most often."""
    matches_df = (
        classified_rows(spark, source_dir, run)
        .groupBy(F.col("rule_no").alias("winner"), OWN_MATCHES, *EVIDENCE_COLUMNS)
        .agg(F.count("*").alias("n_rows"))
        .select(
            F.explode(run.rules.true_rules(OWN_MATCHES)).alias("rule_no"),
            "winner",
            "n_rows",
        )
    )
    all_rules_df = spark.sql(
        f"SELECT explode(array({', '.join(map(str, run.rules.numbers))})) AS rule_no"
    )
    shadowed_filter = "FILTER (WHERE winner <> rule_no)"
    return (
        matches_df.unionByName(
            all_rules_df.selectExpr("rule_no", "rule_no AS winner", "0L AS n_rows")
        )
        .groupBy("rule_no", "winner")
        .agg(F.sum("n_rows").alias("n_rows"))
        .groupBy("rule_no")
        .agg(
            F.expr("sum(n_rows) AS n_true"),
            F.expr("sum(n_rows) FILTER (WHERE winner = rule_no) AS n_won"),
            F.expr(
                f"max_by(winner, struct(n_rows, -winner)) {shadowed_filter} AS hidden_by"
            ),
            F.expr(f"coalesce(max(n_rows) {shadowed_filter}, 0) AS n_hidden_by"),
        )
    )


def verdict_changes(
    spark: SparkSession,
    source_dir: str,
    run: Run = FOLLOW_UP_RUN,
    extract_days: int = 7,
) -> DataFrame:
    """Return lines whose verdict was added, removed or changed between runs before and after the staging updates.

    The earlier run uses the same window, with its clock set back by `extract_days`.
    """
    staging_df = read_table(spark, source_dir, "staging_lines")
    lookups, updated_df = run_concurrently(
        spark,
        lambda: Lookups.read(spark, source_dir, run).computed(),
        lambda: apply_updates(
            staging_df, read_table(spark, source_dir, "staging_updates")
        ),
    )
    before_df = classify_lines(staging_df, lookups, run.days_earlier(extract_days))
    after_df = classify_lines(updated_df, lookups, run)
    change_kind = first_matching_label(
        added="old_rule_no IS NULL", removed="new_rule_no IS NULL", changed="true"
    )
    return (
        before_df.selectExpr(*LINE, "rule_no AS old_rule_no")
        .unionByName(
            after_df.selectExpr(*LINE, "rule_no AS new_rule_no"),
            allowMissingColumns=True,
        )
        .filter(all_not_null(LINE))
        .groupBy(*LINE)
        .agg(
            F.min("old_rule_no").alias("old_rule_no"),
            F.min("new_rule_no").alias("new_rule_no"),
        )
        .filter("old_rule_no IS DISTINCT FROM new_rule_no")
        .withColumn("change_kind", change_kind)
    )
