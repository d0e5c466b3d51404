"""Run the promise job on named tables, for teams that keep their sources and results in a catalog."""

from pyspark.sql import DataFrame, SparkSession

from pledgeline.plans.run import DEFAULT_RUN, Run
from pledgeline.plans.verdicts import promise_lines
from pledgeline.session import SMALL_SPLITS, step_defaults
from pledgeline.sources.tables import SchemaError, Sources


def insert_into_catalog(df: DataFrame, table: str) -> None:
    """Append rows to an existing table, matching columns by position rather than by name.

    Spark would implicitly cast between numeric types and from any type to string. A type mismatch usually
    means the table's columns were reordered, so this raises `SchemaError` without writing anything.
    """
    target_dtypes = df.sparkSession.table(table).dtypes
    if len(target_dtypes) != len(df.columns):
        raise SchemaError(
            f"{table} has {len(target_dtypes)} columns, not {len(df.columns)}"
        )
    mismatches = [
        f"{table}.{target_col} is {target_type}, but {source_col} is {source_type}"
        for (target_col, target_type), (source_col, source_type) in zip(
            target_dtypes, df.dtypes
        )
        if target_type != source_type
    ]
    if mismatches:
        raise SchemaError("; ".join(mismatches))
    with step_defaults(df.sparkSession, SMALL_SPLITS):
        df.write.insertInto(table)


def promise_catalog_insert(
    spark: SparkSession,
    sources: Sources,
    table: str = "promise_lines",
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Run the promise job, insert its 75 columns by position into an existing `table`, and return that table.

    The insert is append-only and not idempotent: a row produced by two runs is stored twice.
    """
    insert_into_catalog(promise_lines(spark, sources, run), table)
    return spark.sql("SELECT * FROM IDENTIFIER(:table)", {"table": table})
