"""Assign a responsible party to each order line.

The staging table is scanned once. Row-level columns are computed during the scan, so only a narrow
projection is shuffled: first to join reservations, then to co-locate each order's lines. Evidence is
then aggregated and the first matching rule is selected without another shuffle.
"""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.columns import PACKED_ARTICLE_KEY, ROW_ID_COLUMNS, all_not_null
from pledgeline.operators.distinct import row_digest
from pledgeline.operators.groups import Groups
from pledgeline.plans.collateral import (
    IT_DAMAGE,
    IT_FLAG,
    ROLES,
    SUPPLY_DAMAGE,
    SUPPLY_FLAG,
    select_sibling_inputs,
    with_damage_flags,
    with_slow_purchases,
)
from pledgeline.plans.facts import distinct_lines, with_line_facts
from pledgeline.plans.purchase_delay import (
    DELAY_COLUMNS,
    Lookups,
    apply_with_skew_split,
)
from pledgeline.plans.rules import (
    SALES_AND_IT_RULES,
    SUPPLY_RULES,
    TRANSPORT_RULES,
    WAREHOUSE_RULES,
)
from pledgeline.plans.run import DEFAULT_RUN, Run
from pledgeline.sources.schemas import STAGING_COLUMNS
from pledgeline.sources.tables import read_table

OWN_MATCHES = "own_matches"
EVIDENCE_COLUMNS = (IT_FLAG, SUPPLY_FLAG, *DELAY_COLUMNS)

LATE_OR_UNKNOWN = "top_retard_expedito IS DISTINCT FROM 0"

# A transformation of classified lines that never combines rows from different orders.
OrderStep = Callable[[DataFrame], DataFrame]


def select_responsibility_inputs(
    staging: DataFrame, run: Run, *extra_columns: str | Column
) -> DataFrame:
    """Select the inputs that `assign_responsibility` needs from staging, plus `extra_columns`.

    Sibling lines share an order date, so orders older than every line in the window cannot affect the result.
    That filter is pushed down to the scan, so cost scales with the window rather than the full history.
    """
    if run.window_start is not None:
        (min_order_date,) = (
            staging.filter(run.in_window).selectExpr("min(date_cre_cmd)").first()
        )
        staging = staging.filter(
            f"date_cre_cmd >= DATE'{min_order_date or date.max}' OR date_cre_cmd IS NULL"
        )
    return select_sibling_inputs(
        staging,
        run,
        "date_liv_initiale",
        run.rules.own_matches().alias(OWN_MATCHES),
        *extra_columns,
    )


def assign_responsibility(
    lines: DataFrame, groups: Groups, lookups: Lookups, run: Run
) -> DataFrame:
    """Return the distinct lines in the run's window with their evidence columns, `rule_no` and `responsabilite`.

    Lines outside the window are not returned, but they still count as siblings.
    """
    lines = with_slow_purchases(lines, groups, lookups, run)
    lines = with_damage_flags(lines, groups, SUPPLY_DAMAGE | IT_DAMAGE).drop(
        *ROLES, "slow_purchase"
    )
    return (
        _with_shared_evidence(lines, groups, run)
        .withColumn("rule_no", run.rules.winner(OWN_MATCHES))
        .withColumn("responsabilite", run.rules.label_of("rule_no"))
    )


def classify_lines(
    staging: DataFrame,
    lookups: Lookups,
    run: Run,
    *extra_columns: str | Column,
    per_order: OrderStep | None = None,
) -> DataFrame:
    """Classify the lines in the run's window, passing through the staging columns or expressions in `extra_columns`.

    Staging rows that differ only in columns that are neither required nor passed through are deduplicated.
    That suits line-level and order-level analysis; use `classified_rows` for row counts.

    `per_order` is applied while non-skewed orders are still partitioned by order. After the union with skewed
    orders, aggregating by order would reshuffle every row into tasks whose size grows with the table.
    """

    def classify(
        lines: DataFrame, groups: Groups, lookups: Lookups, run: Run
    ) -> DataFrame:
        classified = assign_responsibility(lines, groups, lookups, run)
        return per_order(classified) if per_order else classified

    return apply_with_skew_split(
        select_responsibility_inputs(staging, run, *extra_columns),
        lookups,
        run,
        classify,
    )


def classified_lines(
    spark: SparkSession,
    source_dir: str,
    run: Run,
    *extra_columns: str | Column,
    per_order: OrderStep | None = None,
) -> DataFrame:
    """Read the source tables and apply `classify_lines`."""
    staging = read_table(spark, source_dir, "staging_lines")
    return classify_lines(
        staging,
        Lookups.read(spark, source_dir, run),
        run,
        *extra_columns,
        per_order=per_order,
    )


def classified_rows(
    spark: SparkSession,
    source_dir: str,
    run: Run,
    *extra_columns: str | Column,
    per_order: OrderStep | None = None,
) -> DataFrame:
    """Return `classified_lines` with exactly one row for each row that the job would publish."""
    return classified_lines(
        spark,
        source_dir,
        run,
        row_digest(STAGING_COLUMNS),
        *extra_columns,
        per_order=per_order,
    )


def line_responsibility(
    spark: SparkSession, source_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return every line in the rolling window with its evidence columns and first matching rule."""
    return classified_rows(spark, source_dir, run).select(
        *ROW_ID_COLUMNS,
        "date_liv_initiale",
        *EVIDENCE_COLUMNS,
        "rule_no",
        "responsabilite",
    )


def sales_it_rules(
    spark: SparkSession, source_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Classify cancelled lines, on-time lines and delays attributed to sales or IT."""
    return _classify_without_evidence(
        read_table(spark, source_dir, "staging_lines"), run, SALES_AND_IT_RULES
    )


def supply_rules(
    spark: SparkSession, source_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Classify late lines using only the row-level supply rules, ignoring other parties' rules."""
    return _classify_without_evidence(
        read_table(spark, source_dir, "staging_lines").filter(LATE_OR_UNKNOWN),
        run,
        SUPPLY_RULES,
    )


def warehouse_rules(
    spark: SparkSession, source_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Classify late lines using only the warehouse rules, ignoring other parties' rules."""
    return _classify_without_evidence(
        read_table(spark, source_dir, "staging_lines").filter(LATE_OR_UNKNOWN),
        run,
        WAREHOUSE_RULES,
    )


def transport_rules(
    spark: SparkSession, source_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Classify late lines using only the transport rules, ignoring other parties' rules."""
    return _classify_without_evidence(
        read_table(spark, source_dir, "staging_lines").filter(LATE_OR_UNKNOWN),
        run,
        TRANSPORT_RULES,
    )


def _classify_without_evidence(
    staging: DataFrame, run: Run, rule_numbers: Collection[int]
) -> DataFrame:
    rules = run.rules.self_evident(rule_numbers)
    # Exploding a one-element array blocks predicate pushdown, which would evaluate every condition twice.
    evaluated = with_line_facts(staging, run).withColumn(
        "rule_no", F.explode(F.array(rules.first_match()))
    )
    matched = evaluated.filter("rule_no IS NOT NULL")
    return distinct_lines(matched, *ROW_ID_COLUMNS, "rule_no").withColumn(
        "responsabilite", rules.label_of("rule_no")
    )


def _with_shared_evidence(lines: DataFrame, groups: Groups, run: Run) -> DataFrame:
    """Explode each distinct line in the window into every combination of its packed article's evidence values.

    Conflicting values therefore fan a line out into several rows, and a line with a null in its packed
    article key gets null evidence. The collected sets stay small at any data volume: a flag has two
    values, and a delay is a number of days.
    """
    with_evidence_sets = groups.with_totals(
        lines,
        PACKED_ARTICLE_KEY,
        _it=f"collect_set({IT_FLAG})",
        _supply=f"collect_set({SUPPLY_FLAG})",
        _delays=f"collect_set(struct({', '.join(DELAY_COLUMNS)}))",
    )
    evidence_arrays = {
        column: F.expr(
            f"if({all_not_null(PACKED_ARTICLE_KEY)}, sort_array({column}), NULL)"
        )
        for column in ("_it", "_supply", "_delays")
    }
    return (
        with_evidence_sets.filter(run.in_window)
        .withColumns(evidence_arrays)
        .drop(*EVIDENCE_COLUMNS)
        .distinct()
        .selectExpr(
            "*",
            f"explode_outer(_it) AS {IT_FLAG}",
            f"explode_outer(_supply) AS {SUPPLY_FLAG}",
            "inline_outer(_delays)",
        )
        .drop(*evidence_arrays)
    )
