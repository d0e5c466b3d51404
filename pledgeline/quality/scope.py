"""Explain why each OMS row is included in or excluded from the first-reservation lookup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.functions.order_codes import (
    CODE_IS_COMPLETE,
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
from pledgeline.operators.rule_list import first_matching_label
from pledgeline.plans.reservations import KIT_COMPONENT
from pledgeline.plans.run import DEFAULT_RUN, Run
from pledgeline.sources.tables import read_table


def order_code_scope(
    spark: SparkSession, source_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return distinct order headers with their parsed order code and first exclusion reason, if any."""

    def null_if_incomplete(expr: str) -> str:
        return f"if({CODE_IS_COMPLETE}, {expr}, NULL)"

    parsed_columns = {
        "code_bu": F.expr(null_if_incomplete(CODE_UNIT)),
        "num_mag": parse_integer(null_if_incomplete(CODE_STORE)),
        "num_cc": parse_integer(null_if_incomplete(CODE_NUMBER)),
    }
    scope = first_matching_label(
        old=f"NOT {run.in_history}",
        no_code="code_bu IS NULL",
        other_unit=f"num_bu IS DISTINCT FROM {sql_string_literal(run.business_unit)}",
        **EXCLUDED_CODES,
        other_store=(
            "false"
            if run.store is None
            else f"{CODE_STORE} <> {sql_string_literal(run.store)}"
        ),
        bad_number="num_cc IS NULL",
        in_scope="true",
    )
    return (
        read_table(spark, source_dir, "oms_orders")
        .distinct()
        .withColumns(parsed_columns)
        .withColumn("scope", scope)
    )


def order_line_scope(
    spark: SparkSession, source_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return distinct line snapshots with parsed line and article numbers, and any reason they cannot join staging."""
    parsed_columns = {
        "num_lig_cc": parse_rounded_integer("tc_po_line_id"),
        "num_art": parse_integer("sku"),
    }
    scope = first_matching_label(
        old=f"NOT {run.in_history}",
        no_number="tc_po_line_id IS NULL",
        kit_component=KIT_COMPONENT,
        bad_number="num_lig_cc IS NULL",
        bad_article="num_art IS NULL",
        in_scope="true",
    )
    return (
        read_table(spark, source_dir, "oms_order_lines")
        .distinct()
        .withColumns(parsed_columns)
        .withColumn("scope", scope)
    )
