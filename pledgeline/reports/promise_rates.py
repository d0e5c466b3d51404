"""Top-level KPIs: on-time delivery rates and responsibility for late deliveries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.columns import ORDER_KEY, all_not_null
from pledgeline.plans.responsibility import classified_lines, classified_rows
from pledgeline.plans.rules import PARTIES_AT_FAULT, PARTY
from pledgeline.plans.run import DEFAULT_RUN, Run
from pledgeline.plans.verdicts import (
    LATENESS_SUFFIXES,
    LATENESS_INPUTS,
    VERDICT_INPUTS,
    lateness_measures,
    order_verdicts,
)

ROLLING_WEEKS = 4


def responsibility_by_month(
    spark: SparkSession, source_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Count rows and orders per promise month and cause, with each cause's row share and month-over-month change."""
    window = "OVER (PARTITION BY responsabilite ORDER BY promise_month)"
    prev_month_count = f"if(lag(promise_month) {window} = add_months(promise_month, -1), lag(n_rows) {window}, 0)"
    group_keys = (
        F.expr("trunc(date_liv_initiale, 'month') AS promise_month"),
        "responsabilite",
    )
    return (
        classified_rows(
            spark,
            source_dir,
            run,
            per_order=lambda df: df.groupBy(*ORDER_KEY, *group_keys).count(),
        )
        .groupBy("promise_month", "responsabilite")
        .agg(
            F.sum("count").alias("n_rows"),
            F.expr(f"count_if({all_not_null(ORDER_KEY)}) AS n_orders"),
        )
        .selectExpr(
            "promise_month",
            "responsabilite",
            f"{PARTY} AS party",
            "n_rows",
            "n_orders",
            "n_rows / sum(n_rows) OVER (PARTITION BY promise_month) AS month_share",
            f"n_rows - {prev_month_count} AS rows_change",
        )
    )


def weekly_promise_rate(
    spark: SparkSession, source_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the on-time rate of uncancelled orders, per week and over a rolling four-week window.

    Each order is assigned to the week of its latest promised delivery date.
    """
    aggregate_orders = partial(order_verdicts, promised="max(date_liv_initiale)")
    weekly_df = (
        classified_lines(
            spark, source_dir, run, *VERDICT_INPUTS, per_order=aggregate_orders
        )
        .filter(all_not_null(ORDER_KEY))
        .groupBy(F.expr("date_sub(promised, weekday(promised)) AS monday"))
        .agg(
            F.expr("count(*) AS orders"),
            F.expr("count_if(any_cancelled) AS cancelled"),
            F.expr("count_if(promise_broken) AS late"),
        )
    )
    # Explode each week into every rolling window that contains it, including those of weeks without orders.
    return (
        weekly_df.withColumn(
            "age", F.expr(f"explode(sequence(0, {ROLLING_WEEKS - 1}))")
        )
        .groupBy(F.expr("date_add(monday, 7 * age) AS week_start"))
        .agg(
            F.expr("sum(orders) FILTER (WHERE age = 0) AS n_orders"),
            F.expr("sum(cancelled) FILTER (WHERE age = 0) AS cancelled_orders"),
            F.expr("sum(late) FILTER (WHERE age = 0) AS late_orders"),
            F.expr(
                "1 - max(try_divide(late, orders - cancelled)) FILTER (WHERE age = 0) AS promise_rate"
            ),
            F.expr(
                "1 - try_divide(sum(late), sum(orders - cancelled)) AS promise_rate_4w"
            ),
        )
        .filter("n_orders IS NOT NULL")
    )


def lateness_depth_totals(
    spark: SparkSession, source_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Sum the six published lateness measures by warehouse and carrier, with subtotals and a grand total."""
    group_keys = ("code_entrepot", "nom_transporteur_agg")
    measures = dict(
        zip(
            (f"late{suffix}" for suffix in LATENESS_SUFFIXES),
            lateness_measures().values(),
        )
    )
    agg_df = (
        classified_rows(spark, source_dir, run, *group_keys, *LATENESS_INPUTS)
        .groupBy(*group_keys)
        .agg(
            F.expr("count(*) AS n_rows"),
            *(
                F.expr(f"sum(coalesce({measure}, 0)) AS {name}")
                for name, measure in measures.items()
            ),
        )
    )
    level = F.expr(
        "array('both', 'warehouse', 'carrier', 'total')[grouping_id()] AS total_level"
    )
    totals_df = agg_df.cube(*group_keys).agg(
        level, *(F.sum(name).alias(name) for name in ("n_rows", *measures))
    )
    return totals_df.select("total_level", *group_keys, "n_rows", *measures)


def late_order_blame(
    spark: SparkSession, source_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return each late order's most frequent cause and the number of rows attributed to each party at fault."""
    count_columns = {party: f"n_{party.lower()}" for party in PARTIES_AT_FAULT}
    is_at_fault = f"{PARTY} IN {PARTIES_AT_FAULT}"
    aggregate_orders = partial(
        order_verdicts,
        main_rule_no=f"mode(if({is_at_fault}, rule_no, NULL), true)",
        n_faulty=f"count_if({is_at_fault})",
        **{
            column: f"count_if({PARTY} = '{party}')"
            for party, column in count_columns.items()
        },
    )
    orders_df = classified_rows(
        spark, source_dir, run, *VERDICT_INPUTS, per_order=aggregate_orders
    ).filter(all_not_null(ORDER_KEY))
    when_clauses = " ".join(
        f"WHEN {column} THEN '{party}'" for party, column in count_columns.items()
    )
    return orders_df.filter("promise_broken").selectExpr(
        *ORDER_KEY,
        "main_rule_no",
        *count_columns.values(),
        f"CASE nullif(n_faulty, 0) {when_clauses} END AS sole_party",
    )
