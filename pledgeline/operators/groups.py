"""Skew-aware per-group aggregations and joins.

A window is the cheapest way to add group aggregates to each row: after one shuffle, any number of
windows on the same or finer keys reuse the partitioning. But a window runs each group in one task,
and adaptive query execution (AQE) cannot split it. `transform_by_group_size` therefore counts rows
per group first and applies the same logic with two strategies: windows and plain joins for ordinary
groups, and two-stage aggregations and salted joins for hot (skewed) ones. Both return the same rows.

The same counts set the number of partitions for ordinary groups. AQE would size them by compressed
bytes, but a task holds its rows uncompressed, with one copy for each sort after the shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import starmap
from math import ceil

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from pledgeline.sources.scratch import materialize

# Groups with more rows than this session setting are treated as hot.
HOT_GROUP_ROWS_SETTING = "spark.pledgeline.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 100_000

# Target number of rows per task when repartitioning ordinary groups.
TASK_ROWS_SETTING = "spark.pledgeline.taskRows"
DEFAULT_TASK_ROWS = 100_000

# Maximum number of hot keys collected to the driver for predicate pushdown. Larger sets stay in a table.
MAX_LISTED_KEYS = 10_000

# Narrow lookup tables up to this many rows are broadcast regardless of the session's broadcast threshold.
MAX_LOOKUP_ROWS = 500_000

_SALT_COLUMN = "_slice"
_KEY_COLUMN = "_key"


def join_on(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join on columns of the same name, keeping the left side's keys and column order."""
    aliases = {key: f"_other_{key}" for key in keys}
    equality_op = "<=>" if nulls_match else "="
    condition = F.expr(
        " AND ".join(f"{key} {equality_op} {alias}" for key, alias in aliases.items())
    )
    return rows.join(other.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


@dataclass(frozen=True)
class OrdinaryGroups:
    """Operations on non-skewed groups, each of which is known to fit in one task.

    The `keys` passed to the methods must include the keys that the groups were counted on. If `tasks`
    is not set, Spark chooses the number of partitions.
    """

    group_keys: tuple[str, ...]
    tasks: int | None = None

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition by the group keys so that later windows and aggregations within a group need no shuffle."""
        return (
            rows.repartition(self.tasks, *self.group_keys)
            if self.tasks
            else rows.repartition(*self.group_keys)
        )

    def gather_with(
        self, rows: DataFrame, other: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Repartition as in `gather` and left-join `other`, which must also be non-skewed, in one shuffle.

        A plain join on keys finer than the group keys would shuffle the rows a second time.
        """
        packed = other.dropna(subset=list(keys)).select(
            *keys, F.struct(*other.drop(*keys).columns).alias("_other")
        )
        unioned = self.gather(rows.unionByName(packed, allowMissingColumns=True))
        with_matches = self.with_totals(unioned, keys, _matches="collect_list(_other)")
        return with_matches.filter("_other IS NULL").select(
            *rows.columns, F.inline_outer("_matches")
        )

    def thin_copies(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Deduplicate only if duplicates could make `keys` hot. Use where duplicates do not affect the result."""
        return rows

    def with_totals(
        self, rows: DataFrame, keys: Sequence[str], **aggregates: str
    ) -> DataFrame:
        """Add SQL aggregates grouped by `keys` to every row. Null keys are grouped together."""
        partition_by = ", ".join(dict.fromkeys((*self.group_keys, *keys)))
        return rows.selectExpr(
            "*",
            *(
                f"{aggregate} OVER (PARTITION BY {partition_by}) AS {name}"
                for name, aggregate in aggregates.items()
            ),
        )

    def join(
        self,
        rows: DataFrame,
        other: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        nulls_match: bool = False,
    ) -> DataFrame:
        """Join `other`, which has few rows per key, in `tasks` partitions if that exceeds the session's setting.

        Only `other` is repartitioned explicitly. Spark shuffles `rows` to match, unless it can broadcast `other`.
        """
        if (self.tasks or 0) <= int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ):
            return join_on(rows, other, keys, how, nulls_match)
        if not nulls_match:
            return join_on(rows, other.repartition(self.tasks, *keys), keys, how)
        # A null-safe join would reshuffle both sides. Use a struct key, whose null fields already compare equal.
        join_key = F.struct(*keys)
        return self.join(
            rows.withColumn(_KEY_COLUMN, join_key),
            other.withColumn(_KEY_COLUMN, join_key).drop(*keys),
            [_KEY_COLUMN],
            how,
        ).drop(_KEY_COLUMN)


class HotGroups:
    """Skew-safe versions of the `OrdinaryGroups` operations, for groups of any size.

    Finer keys often split a hot group into small groups, which are then treated as ordinary.
    Where the keys are still hot, each chunk of consecutive rows gets its own salt, and the other side
    of the join is replicated only for the salts that occur with its key. No salted join key then has
    more than `hot_threshold` rows.
    """

    def __init__(self, rows: DataFrame, group_keys: Sequence[str], hot_threshold: int):
        self._rows, self._limit = rows, hot_threshold
        self._hot_under = {frozenset(group_keys): True}

    def gather(self, rows: DataFrame) -> DataFrame:
        return rows

    def gather_with(
        self, rows: DataFrame, other: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        return self.join(rows, other, keys, "left")

    def thin_copies(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        return rows.distinct() if self._is_hot(keys) else rows

    def with_totals(
        self, rows: DataFrame, keys: Sequence[str], **aggregates: str
    ) -> DataFrame:
        if not self._is_hot(keys):
            # Put the finest key first: the coarse keys have low cardinality and would slow the sort.
            return OrdinaryGroups(tuple(reversed(keys))).with_totals(
                rows, keys, **aggregates
            )
        salted = self._sliced(rows)
        totals = salted.groupBy(*keys).agg(
            *(F.expr(aggregate).alias(name) for name, aggregate in aggregates.items()),
            F.collect_set(_SALT_COLUMN).alias(_SALT_COLUMN),
        )
        replicated = totals.withColumn(_SALT_COLUMN, F.explode(_SALT_COLUMN))
        return join_on(
            salted, replicated, (*keys, _SALT_COLUMN), nulls_match=True
        ).drop(_SALT_COLUMN)

    def join(
        self,
        rows: DataFrame,
        other: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        nulls_match: bool = False,
    ) -> DataFrame:
        if not self._is_hot(keys):
            return join_on(rows, other, keys, how, nulls_match)
        salted = self._sliced(rows)
        replicated = join_on(
            salted.select(*keys, _SALT_COLUMN).distinct(),
            other,
            keys,
            nulls_match=nulls_match,
        )
        return join_on(
            salted, replicated, (*keys, _SALT_COLUMN), how, nulls_match
        ).drop(_SALT_COLUMN)

    def _is_hot(self, keys: Sequence[str]) -> bool:
        """Return whether `keys` are hot. Skips the count if cached, or if a subset is known not to be hot."""
        key_set = frozenset(keys)
        if key_set not in self._hot_under:
            has_unskewed_subset = any(
                cached <= key_set and not is_hot
                for cached, is_hot in self._hot_under.items()
            )
            self._hot_under[key_set] = (
                not has_unskewed_subset
                and not _find_hot_keys(self._rows, keys, self._limit).isEmpty()
            )
        return self._hot_under[key_set]

    def _sliced(self, rows: DataFrame) -> DataFrame:
        """Salt each chunk of consecutive rows. Materializing keeps the salts stable across task retries."""
        return materialize(
            rows.withColumn(
                _SALT_COLUMN, F.expr(f"monotonically_increasing_id() div {self._limit}")
            )
        )


Groups = OrdinaryGroups | HotGroups


class GroupSizes:
    """Detects a table's hot groups. Rows are counted eagerly, by a job that reads only the key columns.

    The result can be reused for DataFrames derived from that table, which would cost more to count.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._keys = tuple(keys)
        self._limit = int(
            rows.sparkSession.conf.get(
                HOT_GROUP_ROWS_SETTING, str(DEFAULT_HOT_GROUP_ROWS)
            )
        )
        self._hot = _find_hot_keys(rows, keys, self._limit)
        # All ordinary groups are summed under a null key, which sorts first.
        hot_key = F.when(F.col("_size") > self._limit, F.struct(*keys)).alias(
            "_hot_key"
        )
        sizes = (
            _sizes(rows, keys)
            .groupBy(hot_key)
            .agg(F.sum("_size"))
            .orderBy("_hot_key")
            .take(MAX_LISTED_KEYS + 2)
        )
        self._listed = [key for key, _ in sizes if key is not None]
        rows_per_task = int(
            rows.sparkSession.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS))
        )
        num_tasks = ceil(
            sum(size for key, size in sizes if key is None) / rows_per_task
        )
        self._tasks = (
            max(num_tasks, rows.sparkSession.sparkContext.defaultParallelism)
            if num_tasks > 1
            else None
        )

    def split(self, rows: DataFrame) -> list[tuple[DataFrame, Groups]]:
        """Split `rows` into ordinary groups and hot groups (if any), each paired with its `Groups` strategy."""
        ordinary_groups = OrdinaryGroups(self._keys, self._tasks)
        if not self._listed:
            return [(rows, ordinary_groups)]
        if len(self._listed) <= MAX_LISTED_KEYS:
            hot_keys = rows.sparkSession.createDataFrame(self._listed, self._hot.schema)
            candidate_rows = _prefilter_by_hot_keys(rows, self._listed)
        else:
            hot_keys = materialize(self._hot)
            candidate_rows = rows
            if hot_keys.count() > MAX_LOOKUP_ROWS:
                # Too many keys to broadcast. The hot-group strategy is also correct for ordinary groups.
                return [(rows, HotGroups(rows, self._keys, self._limit))]
        hot_rows = join_on(
            candidate_rows,
            F.broadcast(hot_keys),
            self._keys,
            "left_semi",
            nulls_match=True,
        )
        ordinary_rows = join_on(
            rows, F.broadcast(hot_keys), self._keys, "left_anti", nulls_match=True
        )
        return [
            (ordinary_rows, ordinary_groups),
            (hot_rows, HotGroups(hot_rows, self._keys, self._limit)),
        ]

    def apply(
        self, rows: DataFrame, transform: Callable[[DataFrame, Groups], DataFrame]
    ) -> DataFrame:
        """Apply `transform` separately to the ordinary and hot groups of `rows`, and union the results."""
        return reduce(DataFrame.unionByName, starmap(transform, self.split(rows)))

    def join(
        self,
        rows: DataFrame,
        other: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        nulls_match: bool = False,
    ) -> DataFrame:
        """Join `other`, which has few rows per key, salting hot keys. `keys` must include the group keys."""
        return self.apply(
            rows,
            lambda subset, groups: groups.join(subset, other, keys, how, nulls_match),
        )


def transform_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, Groups], DataFrame],
) -> DataFrame:
    """Count the rows per group, then apply `transform` separately to the ordinary and hot groups."""
    return GroupSizes(rows, keys).apply(rows, transform)


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Add SQL aggregates grouped by `keys` to every row. Safe for groups of any size."""
    return transform_by_group_size(
        rows,
        keys,
        lambda subset, groups: groups.with_totals(subset, keys, **aggregates),
    )


def join_salted(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join `other`, which has few rows per key, salting the hot keys of `rows`."""
    return GroupSizes(rows, keys).join(rows, other, keys, how, nulls_match)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
    most_rows: int | None = None,
) -> DataFrame:
    """Join a narrow lookup table, with a broadcast join if it is small enough and a salted join otherwise.

    Pass a known upper bound on its row count as `most_rows` to skip counting the table.
    """
    if (lookup.count() if most_rows is None else most_rows) <= MAX_LOOKUP_ROWS:
        return join_on(rows, F.broadcast(lookup), keys, how, nulls_match)
    return join_salted(rows, lookup, keys, how, nulls_match)


def _sizes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(F.expr("count(*) AS _size"))


def _find_hot_keys(
    rows: DataFrame, keys: Sequence[str], hot_threshold: int
) -> DataFrame:
    return _sizes(rows, keys).filter(f"_size > {hot_threshold}").drop("_size")


def _prefilter_by_hot_keys(rows: DataFrame, hot_keys: list[Row]) -> DataFrame:
    """Filter on the first key column if it is an integer, so Parquet can skip row groups with no hot key."""
    key_col = hot_keys[0].__fields__[0]
    values = {key[0] for key in hot_keys}
    if not isinstance(rows.schema[key_col].dataType, IntegralType):
        return rows
    in_list = ", ".join("NULL" if value is None else str(value) for value in values)
    return rows.filter(
        f"{key_col} IN ({in_list})"
        + (f" OR {key_col} IS NULL" if None in values else "")
    )
