"""Audit checks for the published table."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.columns import ORDER_KEY, ROW_ID_COLUMNS, all_not_null
from pledgeline.functions.order_codes import published_order_id
from pledgeline.functions.text import sql_string_literal
from pledgeline.loads.publishing import ensure_published
from pledgeline.operators.groups import join_on
from pledgeline.operators.merge import KeySet
from pledgeline.operators.ranking import top_n_per_group
from pledgeline.plans.responsibility import EVIDENCE_COLUMNS, classified_lines
from pledgeline.plans.run import DEFAULT_RUN, Run
from pledgeline.plans.verdicts import LATE_MEASURE, LATE_ORDER_ID
from pledgeline.sources.scratch import materialize

# Default order ids for `audit_order_lookup`, each made up of store, order number and order date.
AUDITED_ORDERS = (
    "380-90001-2021-06-15",
    "380-90002-2021-10-02",
    "380-90003-2022-02-09",
    "380-429172-2021-12-27",
    "380-651272-2022-01-02",
    "380-999503-2021-12-26",
)


def build_audit_rows(
    published: DataFrame, order_ids: Collection[str | None] | None = None
) -> DataFrame:
    """Add the `late_order` and `late_container` ids to published rows, optionally filtered to `order_ids`.

    All published columns are kept. Ids are matched as exact strings, and the filter is pushed down to the scan.
    """
    df = published
    if order_ids is not None:
        id_literals = ", ".join(
            sql_string_literal(order_id)
            for order_id in order_ids
            if order_id is not None
        )
        df = df.filter(f"id_unique_commande IN ({id_literals or 'NULL'})")
    return df.selectExpr(
        "*",
        f"if({LATE_MEASURE} > 0, id_unique_commande, NULL) AS late_order",
        f"if({LATE_MEASURE} > 0, id_unique_contenant, NULL) AS late_container",
    )


def late_counts(audit_rows: DataFrame) -> DataFrame:
    """Return one row comparing counts of orders and containers with a late line to orders classified as late."""
    return audit_rows.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("late_order").alias("late_orders"),
        F.count_distinct("late_container").alias("late_containers"),
        F.count_distinct(LATE_ORDER_ID).alias("verdict_orders"),
    )


def audit_late_counts(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Count late orders and containers in the published table, publishing it first if it does not exist."""
    return late_counts(
        build_audit_rows(ensure_published(spark, source_dir, target, run).read())
    )


def audit_order_lookup(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
    order_ids: Collection[str] = AUDITED_ORDERS,
) -> DataFrame:
    """Return the main published columns for `order_ids`, publishing the table first if it does not exist."""
    return build_audit_rows(
        ensure_published(spark, source_dir, target, run).read(), order_ids
    ).selectExpr(
        "id_unique_commande",
        "late_order AS id_unique_commande_non_annule_non_choix_retard",
        "late_container AS id_unique_ligne_non_annule_non_choix_retard",
        *(
            *ROW_ID_COLUMNS,
            "date_liv_initiale",
            "top_annulation",
            "top_retard_expedito",
            "retard_non_annule",
        ),
        *(*EVIDENCE_COLUMNS, "responsabilite", LATE_MEASURE, LATE_ORDER_ID),
    )


def sample_orders(classified: DataFrame, per_cause: int) -> DataFrame:
    """Sample orders stratified by cause, selecting those whose ids have the smallest SHA-256 hashes.

    An auditor can reproduce the sample with any tool, and it is independent of row order and order size.
    """
    orders = classified.filter(all_not_null(ORDER_KEY)).withColumn(
        "id_unique_commande", published_order_id()
    )
    population = materialize(
        orders.select("responsabilite", "id_unique_commande").distinct()
    )
    sampled_orders = top_n_per_group(
        population,
        ["responsabilite"],
        "sha2(id_unique_commande, 256)",
        per_cause,
        "draw_no",
    )
    population_sizes = population.groupBy("responsabilite").agg(
        F.count("*").alias("population")
    )
    sample = join_on(
        sampled_orders, population_sizes, ["responsabilite"], nulls_match=True
    )
    return sample.select(
        "responsabilite", "draw_no", "id_unique_commande", "population"
    )


def audit_sample(
    spark: SparkSession, source_dir: str, run: Run = DEFAULT_RUN, per_cause: int = 20
) -> DataFrame:
    """Return a deterministic sample of orders per cause for manual review."""
    return sample_orders(classified_lines(spark, source_dir, run), per_cause)


def audit_sample_lines(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
    per_cause: int = 20,
) -> DataFrame:
    """Return all published rows for the sampled orders, with their `late_order` and `late_container` ids."""
    published = ensure_published(spark, source_dir, target, run).read()
    return build_audit_rows(
        KeySet(sample_orders(published, per_cause), ["id_unique_commande"]).matching(
            published
        )
    )
