"""A date-partitioned Parquet table with atomic commits.

Overwriting Parquet in place deletes the old files before the new ones are written, so an interrupted
job loses rows. Instead, each write goes to its own directory and is committed only when a small
versioned manifest, which lists the table's current files, is renamed into place:

    <path>/data/write=<id>/<period>=<first day>/part-*.parquet
    <path>/versions/00000002.json

Files are never deleted; `unused_files` lists the ones that a retention job can remove.
"""

import json
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from math import ceil
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pledgeline.operators.groups import join_lookup
from pledgeline.session import SMALL_SPLITS, step_defaults
from pledgeline.sources.folder import Folder
from pledgeline.sources.scratch import materialize

# The directory name that Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Maximum rows per file, which also limits how many rows a single-row update rewrites.
FILE_ROWS_SETTING = "spark.pledgeline.fileRows"
DEFAULT_FILE_ROWS = 2_000_000

# Approximate maximum rows that one task sorts and writes when row counts are known in advance.
RANGE_ROWS = 250_000


@dataclass(frozen=True)
class DatePartitioning:
    """A partition spec that derives the partition column `name` from the day or month of the column `source`.

    Within a partition, files are range-clustered by the `clustered_by` columns, which default to `source`.
    """

    name: str
    source: str
    unit: Literal["day", "month"] = "month"
    clustered_by: tuple[str, ...] = ()

    def __str__(self) -> str:
        return f"{self.name}, the {self.unit} of {self.source}"

    @property
    def column(self) -> Column:
        date_expr = f"date({self.source})"
        return F.expr(
            date_expr if self.unit == "day" else f"trunc({date_expr}, 'month')"
        ).alias(self.name)

    @property
    def file_order(self) -> tuple[str, ...]:
        return self.clustered_by or (self.source,)

    def of(self, day: date | None) -> str:
        """Return the partition value for `day`."""
        if day is None:
            return NULL_PARTITION
        return str(day if self.unit == "day" else day.replace(day=1))


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has committed to the table since this job opened it."""


class DatedTable:
    """A table handle that reads the snapshot taken when it was opened, plus its own writes."""

    def __init__(self, spark: SparkSession, path: str, period: DatePartitioning):
        self.spark = spark
        self.path = path.rstrip("/")
        self.period = period
        self._folder = Folder(spark, self.path)
        self._view_setting = f"spark.pledgeline.viewOf.{self.path}"
        self._state: dict[str, Any] = {
            "version": 0,
            "period": str(period),
            "files": [],
            "notes": {},
        }
        manifests = [
            name for name in self._folder.names_in("versions") if name.endswith(".json")
        ]
        if manifests:
            self._state = json.loads(self._folder.read(f"versions/{max(manifests)}"))
        if self._state["period"] != str(period):
            raise ValueError(
                f"{self.path} is partitioned by {self._state['period']}, not by {period}"
            )

    @property
    def exists(self) -> bool:
        return self._state["version"] > 0

    @property
    def periods(self) -> set[str]:
        """The values of all non-empty partitions."""
        return set(map(_partition_value_from_path, self._state["files"]))

    @property
    def notes(self) -> dict[str, Any]:
        """Commit metadata that writers use to track their progress."""
        return dict(self._state["notes"])

    def periods_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of `rows`."""
        return {
            self.period.of(day)
            for (day,) in rows.select(self.period.column).distinct().collect()
        }

    def periods_since(self, start_date: date) -> set[str]:
        """Return the existing partitions that can contain rows dated on or after `start_date`."""
        return {
            period
            for period in self.periods - {NULL_PARTITION}
            if period >= self.period.of(start_date)
        }

    def files(self, periods: Collection[str] | None = None) -> set[str]:
        """Return the current files in the given partitions (default: all), relative to `<path>/data`."""
        return {
            file
            for file in self._state["files"]
            if periods is None or _partition_value_from_path(file) in periods
        }

    def files_with(
        self,
        row_filter: Callable[[DataFrame], DataFrame],
        periods: Collection[str] | None = None,
    ) -> set[str]:
        """Return the `files` with at least one row that passes `row_filter`. Only the columns it needs are read."""
        if not (files := self.files(periods)):
            return set()
        with_file_df = self.read_files(files).selectExpr(
            "*", "substring_index(_metadata.file_path, '/', -3) AS _file"
        )
        return {
            file
            for (file,) in row_filter(with_file_df).select("_file").distinct().collect()
        }

    def read(self, periods: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (default: all) with the schema they were written with."""
        return self.read_files(self.files(periods))

    def read_since(self, start_date: date) -> DataFrame:
        """Read the rows dated on or after `start_date`. Older partitions are pruned before file listing."""
        return self.read(self.periods_since(start_date)).filter(
            f"date({self.period.source}) >= DATE'{start_date}'"
        )

    def read_files(self, files: Collection[str]) -> DataFrame:
        """Read the given data files of this table."""
        return self.spark.read.schema(self._schema()).parquet(
            *(f"{self.path}/data/{file}" for file in sorted(files))
        )

    def offer_as(self, view_name: str) -> None:
        """Register the table as a temporary view that is refreshed after every write in this session."""
        self.read().createOrReplaceTempView(view_name)
        self.spark.conf.set(self._view_setting, view_name)

    def write(
        self,
        rows: DataFrame,
        replacing: Collection[str] = (),
        replacing_files: Collection[str] = (),
        dated_like: DataFrame | None = None,
        **notes: Any,
    ) -> None:
        """Commit `rows` and `notes`, replacing the partitions in `replacing` and the files in `replacing_files`.

        Rows are range-partitioned evenly across tasks, so a skewed month is written by many tasks. The rows of a
        hot key stay spread over as many tasks as they have input partitions.

        Spark samples the data to find range boundaries, which runs the last stage of `rows` twice. If that is
        expensive and the first clustering column is a date, pass `dated_like`: a cheap DataFrame with roughly the
        same row count per partition and date. It only affects which task writes each row.
        """
        if self.exists and rows.schema.simpleString() != self._schema().simpleString():
            raise ValueError(
                f"{self.path} holds {self._schema().simpleString()}, not {rows.schema.simpleString()}"
            )
        version = self._state["version"] + 1
        write_dir = f"write={version}-{uuid.uuid4().hex}"
        sort_columns = (self.period.name, *self.period.file_order)
        with_period_df = rows.select("*", self.period.column)
        if dated_like is None:
            repartitioned_df = with_period_df.repartitionByRange(
                *sort_columns, F.spark_partition_id()
            )
        else:
            repartitioned_df = _repartition_by_day_ranges(
                with_period_df,
                dated_like.select(self.period.column, sort_columns[1]),
                sort_columns,
            )
        writer = repartitioned_df.sortWithinPartitions(*sort_columns).write.partitionBy(
            self.period.name
        )
        max_rows_per_file = self.spark.conf.get(
            FILE_ROWS_SETTING, str(DEFAULT_FILE_ROWS)
        )
        with step_defaults(rows.sparkSession, SMALL_SPLITS):
            writer.option("maxRecordsPerFile", max_rows_per_file).parquet(
                f"{self.path}/data/{write_dir}"
            )

        files = sorted(
            self.files() - self.files(replacing) - set(replacing_files)
            | self._files_written(write_dir)
        )
        changes = {
            "version": version,
            "schema": rows.schema.jsonValue(),
            "files": files,
            "notes": self.notes | notes,
        }
        new_state = self._state | changes
        if not self._folder.publish(
            f"versions/{version:08d}.json", json.dumps(new_state)
        ):
            raise ConcurrentWriteError(
                f"version {version} of {self.path} was written by another job"
            )
        self._state = new_state
        if view_name := self.spark.conf.get(self._view_setting, None):
            self.offer_as(view_name)

    def unused_files(self) -> list[str]:
        """List replaced files and orphans from interrupted writes. Delete them only while no job uses the table."""
        return [
            f"{self.path}/data/{file}"
            for file in sorted(self._files_written("*") - self.files())
        ]

    def _schema(self) -> StructType:
        if not self.exists:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return StructType.fromJson(self._state["schema"])

    def _files_written(self, write_dir: str) -> set[str]:
        paths = self._folder.matching(f"data/{write_dir}/{self.period.name}=*/part-*")
        return {"/".join(path.split("/")[-3:]) for path in paths}


def _repartition_by_day_ranges(
    rows: DataFrame, dates_df: DataFrame, sort_columns: tuple[str, ...]
) -> DataFrame:
    """Repartition `rows` into ranges balanced on `dates_df`. Boundary days are split by a hash of `sort_columns`."""
    counts_df = dates_df.groupBy(*dates_df.columns).agg(F.expr("count(*) AS _size"))
    # An unpartitioned window is safe here because its input is bounded by the number of distinct dates.
    offset_expr = (
        f"sum(_size) OVER (ORDER BY {', '.join(dates_df.columns)}) - _size AS _before"
    )
    offsets_df = materialize(counts_df.selectExpr("*", offset_expr))
    day_count, total_rows = offsets_df.selectExpr(
        "count(*)", "coalesce(sum(_size), 1)"
    ).first()
    num_partitions = max(
        ceil(total_rows / RANGE_ROWS), rows.sparkSession.sparkContext.defaultParallelism
    )
    hashed_df = rows.withColumn(
        "_hash", F.xxhash64(*sort_columns, F.spark_partition_id())
    )
    joined_df = join_lookup(
        hashed_df,
        offsets_df,
        dates_df.columns,
        "left",
        nulls_match=True,
        most_rows=day_count,
    )
    position_expr = f"coalesce(_before + pmod(_hash, _size), pmod(_hash, {total_rows}))"
    assigned_df = joined_df.select(
        *rows.columns,
        F.expr(f"int({position_expr} * {num_partitions} div {total_rows}) AS _task"),
    )
    return assigned_df.repartitionById(num_partitions, "_task").drop("_task")


def _partition_value_from_path(file: str) -> str:
    return file.split("/")[1].partition("=")[2]
