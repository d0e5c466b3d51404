"""Batch and streaming readers for the source tables.

Batch jobs accept their sources in three forms:

- a directory that contains each table as `<table>.parquet`, either a single file or a directory of files;
- `catalog:<database>`, for a database in the session catalog that contains each table under its own name;
- a mapping from each source table name to a catalog table name.

Streaming jobs only support a directory of files.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from pledgeline.sources.folder import Folder
from pledgeline.sources.schemas import SCHEMAS, schema_ddl

Sources = str | Mapping[str, str]

_CATALOG_PREFIX = "catalog:"


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source table or has the wrong type."""


def read_table(spark: SparkSession, sources: Sources, table: str) -> DataFrame:
    """Read a source table with its declared schema. For files, this avoids schema inference from Parquet footers."""
    if _catalog_names(sources) is not None:
        return read_validated_table(spark, sources, table).selectExpr(*SCHEMAS[table])
    return spark.read.schema(schema_ddl(table)).parquet(f"{sources}/{table}.parquet")


def read_stream(
    spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a source table as a file stream with its declared schema."""
    if _catalog_names(source_dir) is not None:
        raise SchemaError("a stream needs a folder of files, not named tables")
    reader = spark.readStream.schema(schema_ddl(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts a directory or a glob, and only a glob also matches a single file.
    return reader.parquet(f"{source_dir}/{{{table}.parquet}}")


def read_validated_table(
    spark: SparkSession, sources: Sources, table: str
) -> DataFrame:
    """Read a source table, including any extra columns, and validate it against its declared schema.

    Where `read_table` would silently fill a missing column with nulls, this raises an error naming the column.
    """
    catalog_names = _catalog_names(sources)
    df = (
        spark.read.parquet(f"{sources}/{table}.parquet")
        if catalog_names is None
        else spark.table(catalog_names[table])
    )
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    errors = [
        f"{table}.{column} is "
        + (
            f"{actual_types[column]}, not {expected_type}"
            if column in actual_types
            else "missing"
        )
        for column, expected_type in SCHEMAS[table].items()
        if actual_types.get(column) != expected_type
    ]
    if errors:
        raise SchemaError("; ".join(errors))
    return df


def check_schemas(spark: SparkSession, sources: Sources) -> list[str]:
    """Validate the schemas of all source tables that exist, and return their names."""
    if (catalog_names := _catalog_names(sources)) is None:
        dir_entries = Folder(spark, sources).names_in()
        tables = [table for table in SCHEMAS if f"{table}.parquet" in dir_entries]
    else:
        tables = [
            table
            for table, name in catalog_names.items()
            if spark.catalog.tableExists(name)
        ]
    if not tables:
        raise SchemaError(f"{sources} holds none of the source tables")
    for table in tables:
        read_validated_table(spark, sources, table)
    return tables


def _catalog_names(sources: Sources) -> Mapping[str, str] | None:
    if isinstance(sources, Mapping):
        return sources
    if str(sources).startswith(_CATALOG_PREFIX):
        return {
            table: f"{sources.removeprefix(_CATALOG_PREFIX)}.{table}"
            for table in SCHEMAS
        }
    return None
