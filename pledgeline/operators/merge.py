"""Merge changes into a stored table by key, rewriting only the files that contain those keys.

All key comparisons are null-safe.
"""

from collections.abc import Callable, Collection, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgeline.operators.groups import join_lookup, join_on
from pledgeline.sources.dated_table import DatedTable
from pledgeline.sources.scratch import materialize


class KeySet:
    """The distinct keys of a set of changes.

    The keys are materialized and counted once. A small set is then broadcast, so filtering a large
    table by it needs no shuffle.
    """

    def __init__(self, changes: DataFrame, keys: Sequence[str]):
        self.keys = tuple(keys)
        self._values = materialize(changes.select(*keys).distinct())

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        return self._join(df, self._values, self.keys, "left_semi")

    def matching_on(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows that match the set on the given subset of its key columns."""
        return self._join(df, self._values.select(*keys).distinct(), keys, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set."""
        return self._join(df, self._values, self.keys, "left_anti")

    def missing_from(self, table: DatedTable) -> DataFrame:
        """Return the keys in the set that are not in the table."""
        existing_keys = self.stored_in(table).select(*self.keys)
        return join_on(
            self._values, existing_keys, self.keys, "left_anti", nulls_match=True
        )

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column `flag_col` indicating whether each row's key is in the set."""
        return self._join(
            df, self._values.withColumn(flag_col, F.lit(True)), self.keys, "left"
        ).fillna(False, [flag_col])

    def stored_in(self, table: DatedTable) -> DataFrame:
        """Read the table's rows whose key is in the set."""
        periods, predicate = self._where_in(table)
        return self.matching(table.read(periods).filter(predicate))

    def files_in(self, table: DatedTable) -> set[str]:
        """Return the table's files that contain a key in the set."""
        if not table.periods:
            return set()
        periods, predicate = self._where_in(table)
        return table.files_with(lambda df: self.matching(df.filter(predicate)), periods)

    @cached_property
    def _size(self) -> int:
        return self._values.count()

    def _join(
        self, df: DataFrame, key_values: DataFrame, keys: Sequence[str], how: str
    ) -> DataFrame:
        return join_lookup(
            df, key_values, keys, how, nulls_match=True, most_rows=self._size
        )

    def _where_in(self, table: DatedTable) -> tuple[set[str] | None, str]:
        """Derive the partitions to scan and a Parquet pushdown predicate from the keys, where possible."""
        periods = (
            table.periods_of(self._values) if table.period.source in self.keys else None
        )
        sort_col = table.period.file_order[0]
        dtype = dict(self._values.dtypes).get(sort_col)
        if dtype == "date":
            return periods, date_in_condition(
                sort_col,
                [day for (day,) in self._values.select(sort_col).distinct().collect()],
            )
        if dtype == "bigint":
            min_value, max_value = self._values.agg(
                F.min(sort_col), F.max(sort_col)
            ).first()
            return (
                periods,
                f"{sort_col} BETWEEN {min_value or 0} AND {max_value or 0} OR {sort_col} IS NULL",
            )
        return periods, "true"


def date_in_condition(date_expr: str, dates: Collection[date | None]) -> str:
    """Build a SQL condition that checks whether `date_expr` is in `dates`, which may include null."""
    in_list = ", ".join(f"DATE'{day}'" for day in dates if day) or "NULL"
    return f"({date_expr} IN ({in_list})" + (
        f" OR {date_expr} IS NULL)" if None in dates else ")"
    )


def replace_keys(
    table: DatedTable,
    changed_keys: KeySet,
    df: DataFrame,
    dated_like: DataFrame | None = None,
) -> None:
    """Replace all existing rows for `changed_keys` with `df`. Keys with no rows in `df` are deleted.

    `dated_like` is a proxy for `df`, as in `DatedTable.write`. The rows of the rewritten files are added to it.
    """
    if files := changed_keys.files_in(table):
        existing = table.read_files(files)
        df = changed_keys.others(existing).unionByName(df)
        if dated_like is not None:
            dated_like = dated_like.unionByName(existing, allowMissingColumns=True)
    table.write(df, replacing_files=files, dated_like=dated_like)


def upsert(table: DatedTable, df: DataFrame, keys: Sequence[str]) -> None:
    """Insert `df`, replacing existing rows with the same keys. `df` is computed only once."""
    df = materialize(df, table.spark)
    if table.periods:
        replace_keys(table, KeySet(df, keys), df)
    else:
        table.write(df)


def merge_keys(
    table: DatedTable,
    changes: DataFrame,
    keys: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Replace the existing rows for each key in `changes` with `merge_fn` applied to those rows and the changes.

    If `merge_fn` is order-independent and ignores duplicates, batches can safely be late, replayed or split.
    """
    if not table.periods:
        table.write(merge_fn(changes))
        return
    changed_keys = KeySet(changes, keys)
    files = changed_keys.files_in(table)
    existing = table.read_files(files)
    merged = merge_fn(changed_keys.matching(existing).unionByName(changes))
    table.write(
        changed_keys.others(existing).unionByName(merged), replacing_files=files
    )


def insert_missing(table: DatedTable, df: DataFrame) -> None:
    """Append the distinct rows that are not yet in the table. Only the partitions covered by `df` are scanned."""
    table.write(
        KeySet(df, df.columns).missing_from(table) if table.periods else df.distinct()
    )


def append_new_rows(table: DatedTable, df: DataFrame) -> None:
    """Append `df`, keeping duplicates but skipping rows already written by an earlier attempt."""
    table.write(df.exceptAll(table.read(table.periods_of(df))) if table.periods else df)
