"""Write the published line table: append, window refresh, incremental refresh and backfill.

All of these jobs store the table in `<target>/published`, so they can run against the same target in turn.
"""

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.columns import ORDER_KEY, ORDER_KEY_BY_DATE, ROW_ID_COLUMNS
from pledgeline.loads.staging import (
    ORDER_MONTH,
    record_and_filter_latest,
    quarantine_updates,
    filter_valid_updates,
)
from pledgeline.operators.merge import KeySet, replace_keys
from pledgeline.plans.purchase_delay import Lookups
from pledgeline.plans.run import DEFAULT_RUN, FOLLOW_UP_RUN, Run
from pledgeline.plans.verdicts import (
    LATE_MEASURE,
    LATE_ORDER_ID,
    promise_lines,
    build_published_rows,
)
from pledgeline.session import run_concurrently
from pledgeline.sources.dated_table import DatedTable, DatePartitioning
from pledgeline.sources.scratch import new_scratch_path
from pledgeline.sources.tables import read_table

PROMISE_MONTH = DatePartitioning(
    "promise_month", "date_liv_initiale", clustered_by=ORDER_KEY_BY_DATE
)

MAIN_COLUMNS = (
    *ROW_ID_COLUMNS,
    "date_liv_initiale",
    "delai_oa_cc",
    "responsabilite",
    LATE_MEASURE,
    LATE_ORDER_ID,
)


def get_published_table(spark: SparkSession, target: str | None) -> DatedTable:
    """Return the published table under `target`, or a new one in the shared scratch directory."""
    return DatedTable(
        spark,
        f"{target or new_scratch_path(spark, 'promise')}/published",
        PROMISE_MONTH,
    )


def ensure_published(
    spark: SparkSession, source_dir: str, target: str | None, run: Run
) -> DatedTable:
    """Return the published table under `target`, populating it with `run` if it does not exist."""
    table = get_published_table(spark, target)
    if not table.exists:
        table.write(
            promise_lines(spark, source_dir, run),
            dated_like=_read_lines_in_window(spark, source_dir, run),
        )
    return table


def refresh_window(
    table: DatedTable,
    df: DataFrame,
    window_start: date | None,
    source_df: DataFrame | None = None,
) -> None:
    """Overwrite the rows promised on or after `window_start` with `df`, or the whole table if no start is given.

    Pass the staging rows that `df` derives from as `source_df` to avoid computing `df` twice.
    """
    if window_start is None or not table.exists:
        table.write(df, replacing=table.periods, dated_like=source_df)
        return
    before_window = table.read([table.period.of(window_start)]).filter(
        f"date_liv_initiale < DATE'{window_start}'"
    )
    if source_df is not None:
        source_df = source_df.union(before_window.select(source_df.columns))
    table.write(
        before_window.unionByName(df),
        replacing=table.periods_since(window_start),
        dated_like=source_df,
    )


class Backfill:
    """A resumable rebuild of the full published history.

    A month's rows and its progress checkpoint are committed atomically. An unfinished backfill whose run
    differs from this one at most by its clock is resumed with its original clock. Any other change, such as
    to the rules, restarts the backfill from scratch, as does setting `afresh`.
    """

    def __init__(
        self,
        table: DatedTable,
        staging: DataFrame,
        lookups: Lookups,
        run: Run,
        afresh: bool = False,
    ):
        self._table = table
        self._staging = staging
        self._lookups = lookups
        self._run = replace(run, window_start=None)
        self.finished_months: list[str] = []
        checkpoint = table.notes.get("backfill")
        if checkpoint and not afresh:
            clock = (
                datetime.fromisoformat(checkpoint["clock"])
                if checkpoint["unfinished"]
                else run.clock
            )
            if (resumed_run := replace(self._run, clock=clock)).digest == checkpoint[
                "run"
            ]:
                self._run = resumed_run
                self.finished_months = checkpoint["months"]
        date_ranges = (
            staging.filter(self._run.in_window)
            .groupBy(table.period.column)
            .agg(F.min("date_cre_cmd"), F.max("date_cre_cmd"))
        )
        self._order_dates = {
            table.period.of(month): bounds for month, *bounds in date_ranges.collect()
        }

    @property
    def pending_months(self) -> list[str]:
        """Months left to rebuild, oldest first. Includes stored months missing from staging, which end up empty."""
        return sorted(
            (self._order_dates.keys() | self._table.periods) - set(self.finished_months)
        )

    def advance(self, num_months: int) -> None:
        """Rebuild and commit the next `num_months` pending months."""
        batch = self.pending_months[:num_months]
        if not batch and self._table.exists:
            return
        in_batch = self._table.period.column.isin(
            [date.fromisoformat(month) for month in batch]
        )
        # Rows of the same order share an order date, so this range covers every row that affects the batch.
        dates = [
            day for month in batch for day in self._order_dates.get(month, ()) if day
        ] or [None]
        in_date_range = F.col("date_cre_cmd").between(
            min(dates), max(dates)
        ) | F.isnull("date_cre_cmd")
        finished = sorted({*self.finished_months, *batch})
        self._table.write(
            build_published_rows(
                self._staging.filter(in_date_range), self._lookups, self._run
            ).filter(in_batch),
            replacing=batch,
            dated_like=self._staging.filter(in_date_range & in_batch),
            backfill={
                "run": self._run.digest,
                "clock": str(self._run.clock),
                "months": finished,
                "unfinished": batch != self.pending_months,
            },
        )
        self.finished_months = finished

    def complete(self, months_per_step: int) -> None:
        """Rebuild all pending months. An interruption loses at most one step of work."""
        if months_per_step < 1:
            raise ValueError("a step must cover at least one month")
        while self.pending_months or not self._table.exists:
            self.advance(months_per_step)


def promise_publish(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Run the promise job, append its rows to the published table and return that table.

    Not idempotent: a rerun appends duplicates. Scheduled reruns use `promise_window_refresh`.
    """
    table = get_published_table(spark, target)
    table.write(
        promise_lines(spark, source_dir, run),
        dated_like=_read_lines_in_window(spark, source_dir, run),
    )
    return table.read()


def promise_window_refresh(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Overwrite the rolling window of the published table; older rows keep their verdicts."""
    table = get_published_table(spark, target)
    lines = promise_lines(spark, source_dir, run)
    refresh_window(
        table, lines, run.window_start, _read_lines_in_window(spark, source_dir, run)
    )
    return table.read().select(*MAIN_COLUMNS)


def promise_incremental_refresh(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run: Run = FOLLOW_UP_RUN,
) -> DataFrame:
    """Republish only the orders in the incremental extracts, and flag their rows as `refreshed`.

    `<target>/extract_times` tracks each order's latest extract timestamp, so stale extracts are ignored
    across runs. Updates with an incomplete order key go to `<target>/quarantine`. If the published table
    does not exist yet, all orders are published first.
    """
    target = target or new_scratch_path(spark, "promise")
    updates = read_table(spark, source_dir, "staging_updates")
    updated_keys = KeySet(filter_valid_updates(updates), ORDER_KEY)
    table, lookups, latest_updates, _ = run_concurrently(
        spark,
        lambda: ensure_published(spark, source_dir, target, run),
        lambda: Lookups.read(spark, source_dir, run, only_for=updated_keys).computed(),
        lambda: record_and_filter_latest(
            DatedTable(spark, f"{target}/extract_times", ORDER_MONTH), updates
        ),
        lambda: quarantine_updates(updates, f"{target}/quarantine"),
    )
    lines = build_published_rows(latest_updates.drop("extract_ts"), lookups, run)
    replace_keys(
        table,
        KeySet(latest_updates, ORDER_KEY),
        lines,
        dated_like=latest_updates.filter(run.in_window),
    )
    return updated_keys.mark(table.read().select(*MAIN_COLUMNS), "refreshed")


def promise_backfill(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
    months_per_step: int = 12,
    afresh: bool = False,
) -> DataFrame:
    """Run or resume a full backfill of the published table, and count rows and late orders per month.

    A backfill already completed for the same run is skipped unless `afresh` is set.
    """
    table = get_published_table(spark, target)
    staging = read_table(spark, source_dir, "staging_lines")
    lookups = Lookups.read(spark, source_dir, run).computed()
    Backfill(table, staging, lookups, run, afresh).complete(months_per_step)
    return (
        table.read()
        .groupBy(PROMISE_MONTH.column)
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(f"count_if({LATE_MEASURE} > 0) AS late_rows"),
            F.expr(f"count(DISTINCT {LATE_ORDER_ID}) AS verdict_orders"),
        )
    )


def _read_lines_in_window(spark: SparkSession, source_dir: str, run: Run) -> DataFrame:
    return read_table(spark, source_dir, "staging_lines").filter(run.in_window)
