"""Validate source tables before the jobs run and quarantine rows with unparseable values."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.functions.order_codes import CODE, CODE_IS_COMPLETE
from pledgeline.functions.text import parse_integer, is_decimal_text
from pledgeline.functions.times import is_time_text
from pledgeline.plans.reservations import KIT_COMPONENT
from pledgeline.session import run_concurrently
from pledgeline.sources.scratch import new_scratch_path
from pledgeline.sources.tables import read_validated_table


class MalformedValuesError(ValueError):
    """Raised when strict validation finds values that cannot be parsed."""


def format_checks() -> dict[str, dict[str, Column]]:
    """Return the conditions that non-null values must satisfy, keyed by table and column."""

    def build_int_checks(*columns: str) -> dict[str, Column]:
        return {column: parse_integer(column).isNotNull() for column in columns}

    is_valid_line_number = is_decimal_text("tc_po_line_id") | F.expr(KIT_COMPONENT)
    return {
        "staging_lines": build_int_checks("num_ett")
        | {
            column: is_time_text(column) for column in ("heure_cre_cmd", "heure_cutoff")
        },
        "oms_allocations": build_int_checks("a_orderid", "a_orderlineid"),
        "oms_order_lines": build_int_checks("sku")
        | {"tc_po_line_id": is_valid_line_number},
        "oms_orders": {CODE: F.expr(CODE_IS_COMPLETE)},
    }


def source_validation(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Split the sources into accepted and quarantined rows, and count nulls and malformed values per column.

    Valid rows are written unchanged to `<target>/accepted`, using the source directory layout. Invalid rows go to
    `<target>/quarantine` with their `failing_columns`. The target must be new, so earlier results are not overwritten.

    Raises:
        SchemaError: if a column is missing or has an unexpected type.
        MalformedValuesError: in `strict` mode, before anything is written, if any value is malformed.
    """
    target = target or new_scratch_path(spark, "validation")
    summary_dfs, write_tasks = [], []
    for table, conditions in format_checks().items():
        source_df = read_validated_table(spark, source_dir, table)
        malformed_flags = {
            column: F.isnotnull(column) & ~condition
            for column, condition in conditions.items()
        }
        summary_dfs.append(_summarize_malformed(source_df, table, malformed_flags))
        for outcome, output_df in _quarantine_malformed(
            source_df, malformed_flags
        ).items():
            write_tasks.append(
                partial(output_df.write.parquet, f"{target}/{outcome}/{table}.parquet")
            )
    summary_df = reduce(DataFrame.unionByName, summary_dfs)

    if strict and (failures := summary_df.filter("n_malformed > 0").collect()):
        raise MalformedValuesError(
            "; ".join(
                f"{row.table_name}.{row.column_name} has {row.n_malformed} malformed values"
                for row in failures
            )
        )
    run_concurrently(spark, *write_tasks)
    return summary_df


def _quarantine_malformed(
    df: DataFrame, malformed_flags: dict[str, Column]
) -> dict[str, DataFrame]:
    is_invalid = reduce(Column.__or__, malformed_flags.values())
    failing_columns = F.array_compact(
        F.array(*(F.when(flag, column) for column, flag in malformed_flags.items()))
    )
    return {
        "accepted": df.filter(~is_invalid),
        "quarantine": df.filter(is_invalid).withColumn(
            "failing_columns", failing_columns
        ),
    }


def _summarize_malformed(
    df: DataFrame, table: str, malformed_flags: dict[str, Column]
) -> DataFrame:
    column_stats = (
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.expr("count(*) AS n_rows"),
            F.expr(f"count_if({column} IS NULL) AS n_null"),
            F.count_if(flag).alias("n_malformed"),
        )
        for column, flag in malformed_flags.items()
    )
    return df.agg(F.array(*column_stats).alias("findings")).select(F.inline("findings"))
