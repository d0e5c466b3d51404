"""Consistency checks across source tables and against their column definitions."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.columns import (
    LINE_NUMBER,
    ORDER_KEY,
    PACKED_ARTICLE_KEY,
    ROW_ID_COLUMNS,
    all_not_null,
)
from pledgeline.functions.text import parse_integer
from pledgeline.functions.times import time_of_day
from pledgeline.operators.distinct import ROW_DIGEST
from pledgeline.operators.groups import join_on
from pledgeline.operators.rule_list import first_matching_label
from pledgeline.plans.cadence import ROUTE_KEY, delivery_days
from pledgeline.plans.collateral import IT_FLAG, SUPPLY_FLAG
from pledgeline.plans.facts import BOUGHT_TO_ORDER, NOT_CANCELLED, distinct_lines
from pledgeline.plans.purchase_delay import DELAY_COLUMNS
from pledgeline.plans.reservations import (
    STORE_LINE_KEY,
    reserved_store_lines,
    store_lines,
)
from pledgeline.plans.responsibility import classified_rows
from pledgeline.plans.run import DEFAULT_RUN, Run
from pledgeline.plans.verdicts import LATENESS_INPUTS
from pledgeline.sources.tables import read_table

# Lines released at or after this time require one less business day before the promised date.
LATE_RELEASE_TIME = "06:30:00"


def staging_oms_reconciliation(
    spark: SparkSession, source_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the store's lines that do not match one-to-one between staging and the order management system."""
    staging_df = store_lines(spark, source_dir, run).select(
        *STORE_LINE_KEY, "date_cre_cmd"
    )
    combined_df = staging_df.unionByName(
        reserved_store_lines(spark, source_dir, run), allowMissingColumns=True
    )
    counts_df = (
        combined_df.filter(all_not_null(STORE_LINE_KEY))
        .distinct()
        .groupBy(*STORE_LINE_KEY)
        .agg(
            F.expr("count(date_cre_cmd) AS n_order_dates"),
            F.expr("count_if(date_cre_cmd IS NULL) AS n_reservation_times"),
        )
    )
    finding = first_matching_label(
        no_reservation="n_reservation_times = 0",
        no_staging_line="n_order_dates = 0",
        number_reused="n_order_dates > 1",
        several_reservations="n_reservation_times > 1",
    )
    return _filter_findings(counts_df, finding)


def late_release_flag_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return distinct released lines whose upstream late-release flag is null or differs from the expected value."""
    required_days = f"delai_contractuel_expedition - if(release_time < '{LATE_RELEASE_TIME}', 0L, 1L)"
    is_late = f"date(datetime_generation_do) > date_liv_initiale OR delai_livraison_post_do < {required_days}"
    mismatched_df = (
        read_table(spark, source_dir, "staging_lines")
        .filter("datetime_generation_do IS NOT NULL")
        .withColumn("release_time", time_of_day("datetime_generation_do"))
        .withColumn("expected_flag", F.expr(f"if({is_late}, 1, 0)"))
        .filter("cause_retard_generation_do IS DISTINCT FROM expected_flag")
    )
    return distinct_lines(
        mismatched_df,
        *ROW_ID_COLUMNS,
        "release_time",
        "cause_retard_generation_do",
        "expected_flag",
    )


def lateness_flag_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return distinct lines with inconsistent lateness flags.

    Order verdicts use `top_retard_expedito`, while line measures use `retard_non_annule` and its
    per-threshold flags, so order-level and line-level metrics disagree on these lines.
    """
    depth_conditions = [f"coalesce({flag}, 0) > 0" for flag in LATENESS_INPUTS]
    is_counted = depth_conditions[0]
    finding = first_matching_label(
        cancelled_but_counted=f"{is_counted} AND top_annulation = 1",
        counted_but_not_late=f"{is_counted} AND top_retard_expedito IS DISTINCT FROM 1",
        late_but_not_counted=f"NOT {is_counted} AND top_retard_expedito = 1 AND {NOT_CANCELLED}",
        depth_skipped=" OR ".join(
            f"({higher} AND NOT {lower})"
            for lower, higher in pairwise(depth_conditions)
        ),
        counted_repeatedly="retard_non_annule > 1",
    )
    mismatched_df = _filter_findings(
        read_table(spark, source_dir, "staging_lines"), finding
    )
    return distinct_lines(
        mismatched_df,
        *ROW_ID_COLUMNS,
        "top_annulation",
        "top_retard_expedito",
        "retard_non_annule",
        "finding",
    )


def cadence_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return store-supplier pairs with late purchases and a missing, empty or conflicting delivery cadence.

    The purchase-delay check respectively uses a default, never triggers, or produces two verdicts for a line.
    """
    late_df = read_table(spark, source_dir, "staging_lines").filter(
        f"{BOUGHT_TO_ORDER} AND retard_non_annule = 1"
    )
    routes_df = (
        distinct_lines(
            late_df,
            parse_integer("num_ett").alias("magasin"),
            F.expr("num_foucom AS code_fournisseur"),
        )
        .filter(all_not_null(ROUTE_KEY))
        .groupBy(*ROUTE_KEY)
        .agg(F.count("*").alias("late_rows"))
    )
    cadences_df = (
        delivery_days(read_table(spark, source_dir, "supplier_cadence"))
        .groupBy(*ROUTE_KEY)
        .agg(
            F.min("nb_cadence_semaine").alias("fewest_days"),
            F.max("nb_cadence_semaine").alias("most_days"),
        )
    )
    finding = first_matching_label(
        no_cadence="most_days IS NULL",
        conflicting="fewest_days < most_days",
        no_delivery_day="most_days = 0",
    )
    return _filter_findings(join_on(routes_df, cadences_df, ROUTE_KEY, "left"), finding)


def order_line_count_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders whose staging line count does not match the declared count. Their verdicts may be incomplete."""
    orders_df = (
        read_table(spark, source_dir, "staging_lines")
        .filter(all_not_null(ORDER_KEY))
        .groupBy(*ORDER_KEY)
        .agg(
            F.count_distinct(LINE_NUMBER).alias("found_lines"),
            F.min("nb_ligne_commande").alias("declared_min"),
            F.max("nb_ligne_commande").alias("declared_max"),
        )
    )
    finding = first_matching_label(
        undeclared="declared_min IS NULL",
        conflicting="declared_min < declared_max",
        lines_missing="found_lines < declared_min",
        lines_extra="found_lines > declared_max",
    )
    return _filter_findings(orders_df, finding)


def verdict_fanout(
    spark: SparkSession, source_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return packed articles with more published rows than staging rows, and the evidence causing the fan-out."""
    # These expressions have low cardinality, so collect_set counts their distinct values without a shuffle per count.
    distinct_exprs = {
        "n_delays": f"struct({', '.join(DELAY_COLUMNS)})",
        "n_supply_flags": SUPPLY_FLAG,
        "n_it_flags": IT_FLAG,
        "n_labels": "responsabilite",
    }

    def count_rows(df: DataFrame) -> DataFrame:
        by_article = df.filter(all_not_null(PACKED_ARTICLE_KEY)).groupBy(
            *PACKED_ARTICLE_KEY
        )
        return by_article.agg(
            F.count_distinct(ROW_DIGEST).alias("staging_rows"),
            F.count("*").alias("published_rows"),
            *(
                F.expr(f"bigint(size(collect_set({expr}))) AS {name}")
                for name, expr in distinct_exprs.items()
            ),
        )

    return classified_rows(spark, source_dir, run, per_order=count_rows).filter(
        "published_rows > staging_rows"
    )


def _filter_findings(df: DataFrame, finding: Column) -> DataFrame:
    return df.withColumn("finding", finding).filter("finding IS NOT NULL")
