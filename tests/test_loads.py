"""Test that stored tables stay correct when loads are repeated, reordered, split or interrupted."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pledgeline.loads.publishing import (
    MAIN_COLUMNS,
    Backfill,
    promise_backfill,
    promise_incremental_refresh,
    promise_publish,
    promise_window_refresh,
    get_published_table,
    refresh_window,
)
from pledgeline.loads.snapshots import (
    SNAPSHOT_MONTH,
    overwrite_daily_snapshots,
    oms_order_merge,
    oms_partitioned_landing,
)
from pledgeline.loads.staging import (
    EXTRACT_MONTH,
    ORDER_MONTH,
    load_staging,
    merge_extracts,
)
from pledgeline.plans.purchase_delay import Lookups
from pledgeline.plans.rules import standard_rules
from pledgeline.plans.run import DEFAULT_RUN, Run
from pledgeline.plans.verdicts import promise_lines
from pledgeline.reports.rule_studies import verdict_changes
from pledgeline.sources.dated_table import DatedTable
from pledgeline.sources.tables import read_table
from pledgeline.stated_sql import load_reference_sql
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    connect_duckdb,
    write_sources,
)
from tests.test_promise_job import make_line

ORDER_KEY_SQL = "num_ett, num_cmd, date_cre_cmd"
MAIN_COLUMNS_SQL = ", ".join(MAIN_COLUMNS)


def reference_sql_for_run(result_name, run_date, window_start="2020-11-30"):
    """Return a result's reference SQL with the given run date and window start."""
    return (
        load_reference_sql(result_name)
        .replace("2022-03-31", run_date)
        .replace("2020-11-30", window_start)
    )


def test_publishing_twice_appends_twice(spark, awkward_sources, tmp_path):
    first_run_rows = promise_publish(spark, awkward_sources, str(tmp_path)).collect()
    assert_same_rows(
        promise_publish(spark, awkward_sources, str(tmp_path)), first_run_rows * 2
    )


def test_window_refresh_preserves_older_rows_and_recovers_from_failure(
    spark, sources, tmp_path
):
    expected = (
        connect_duckdb(sources)
        .sql(
            f"""SELECT {MAIN_COLUMNS_SQL} FROM ({reference_sql_for_run("promise_lines", "2022-02-28", "2020-02-28")})
            WHERE date_liv_initiale < DATE '2020-11-30'
            UNION ALL SELECT {MAIN_COLUMNS_SQL} FROM ({load_reference_sql("promise_lines")})"""
        )
        .fetchall()
    )
    promise_window_refresh(
        spark, sources, str(tmp_path), Run.rolling(datetime(2022, 2, 28, 12), months=24)
    )
    assert_same_rows(promise_window_refresh(spark, sources, str(tmp_path)), expected)

    table = get_published_table(spark, str(tmp_path))
    with pytest.raises(PySparkException, match="stopped"):
        refresh_window(
            table,
            table.read().filter("if(num_cmd = 1, raise_error('stopped'), true)"),
            date(2020, 11, 30),
        )
    assert_same_rows(
        get_published_table(spark, str(tmp_path)).read().select(*MAIN_COLUMNS), expected
    )
    assert_same_rows(promise_window_refresh(spark, sources, str(tmp_path)), expected)


def test_incremental_refresh_replaces_only_updated_orders_and_is_idempotent(
    spark, sources, tmp_path
):
    conn = connect_duckdb(sources)
    conn.execute(f"CREATE TABLE earlier AS {load_reference_sql('promise_lines')}")
    conn.execute(
        f"CREATE OR REPLACE TABLE staging_lines AS SELECT * EXCLUDE (extract_ts) FROM ({load_reference_sql('current_updates')})"
    )
    expected = conn.sql(
        f"""SELECT *, false AS refreshed FROM earlier ANTI JOIN staging_updates USING ({ORDER_KEY_SQL})
            UNION ALL SELECT *, true FROM ({reference_sql_for_run("promise_lines", "2022-04-07")})"""
    )
    rejected = conn.sql(
        "FROM staging_updates WHERE num_ett IS NULL OR num_cmd IS NULL OR date_cre_cmd IS NULL"
    )
    promise_publish(spark, sources, str(tmp_path))
    for _ in range(2):
        refreshed_df = promise_incremental_refresh(spark, sources, str(tmp_path))
        assert_same_rows(
            refreshed_df, expected.project(f"{MAIN_COLUMNS_SQL}, refreshed").fetchall()
        )
    assert_same_rows(
        get_published_table(spark, str(tmp_path)).read(),
        [row[:-1] for row in expected.fetchall()],
    )
    assert_same_rows(
        DatedTable(spark, f"{tmp_path}/quarantine", EXTRACT_MONTH).read(),
        rejected.fetchall(),
    )


def test_incremental_refresh_ignores_stale_extract(spark, tmp_path):
    for day, cancelled in ((5, 1), (2, 0)):
        extract = [
            make_line(1, top_annulation=cancelled, extract_ts=datetime(2022, 4, day))
        ]
        source_dir = write_sources(
            tmp_path / str(day), staging_lines=[make_line(1)], staging_updates=extract
        )
        refreshed_df = promise_incremental_refresh(
            spark, source_dir, f"{tmp_path}/target"
        )
        assert [row.responsabilite for row in refreshed_df.collect()] == [
            "Annulation Ligne"
        ]


def test_backfill_resumes_when_clock_advances_but_restarts_when_rules_change(
    spark, tmp_path
):
    just_after_cutoff = {
        "date_cutoff": date(2021, 6, 8),
        "heure_cutoff": "9:0:0",
        "datetime_expedition": datetime(2021, 6, 8, 9, 5),
    }
    lines = [
        make_line(month, date_liv_initiale=date(2021, month, 21), **just_after_cutoff)
        for month in (6, 7)
    ]
    source_dir = write_sources(tmp_path / "sources", staging_lines=lines)
    target = f"{tmp_path}/target"
    staging_df = read_table(spark, source_dir, "staging_lines")
    lookups = Lookups.read(spark, source_dir, DEFAULT_RUN)
    Backfill(
        get_published_table(spark, target), staging_df, lookups, DEFAULT_RUN
    ).advance(1)
    finished_files = get_published_table(spark, target).files()

    def backfill_and_read(run):
        promise_backfill(spark, source_dir, target, run)
        return (
            get_published_table(spark, target)
            .read()
            .selectExpr("left(responsabilite, 3)", "delai_oa_cc")
        )

    assert_same_rows(
        backfill_and_read(replace(DEFAULT_RUN, clock=datetime(2022, 5, 1))),
        [("ENT", 213)] * 2,
    )
    assert finished_files < get_published_table(spark, target).files()
    assert_same_rows(
        backfill_and_read(replace(DEFAULT_RUN, rules=standard_rules(45))),
        [("TPT", 213)] * 2,
    )


def test_backfill_keeps_finished_months_and_retries_failed_month(
    spark, awkward_sources, tmp_path
):
    staging_df = read_table(spark, awkward_sources, "staging_lines")
    lookups = Lookups.read(spark, awkward_sources, DEFAULT_RUN).computed()

    def make_backfill(df=staging_df, run=DEFAULT_RUN):
        return Backfill(get_published_table(spark, str(tmp_path)), df, lookups, run)

    make_backfill().advance(3)
    finished_files = set(get_published_table(spark, str(tmp_path)).read().inputFiles())
    failing_df = staging_df.selectExpr(
        "* EXCEPT (commentaire)", "string(raise_error('stopped')) AS commentaire"
    )
    with pytest.raises(PySparkException, match="stopped"):
        make_backfill(failing_df).advance(2)
    assert len(make_backfill().finished_months) == 3

    make_backfill().complete(months_per_step=100)
    stored_df = get_published_table(spark, str(tmp_path)).read()
    assert finished_files < set(stored_df.inputFiles())
    assert_same_rows(
        stored_df,
        promise_lines(spark, awkward_sources, replace(DEFAULT_RUN, window_start=None)),
    )
    assert not make_backfill().pending_months
    assert not make_backfill(
        run=replace(DEFAULT_RUN, clock=datetime(2022, 5, 1))
    ).finished_months


def test_merge_handles_late_split_and_duplicate_extracts(
    spark, awkward_sources, tmp_path
):
    table = DatedTable(spark, str(tmp_path), ORDER_MONTH)
    load_staging(table, read_table(spark, awkward_sources, "staging_lines"))
    updates_df = read_table(spark, awkward_sources, "staging_updates")
    for batch_filter in (
        "day(extract_ts) = 3 AND num_art = 1",
        "day(extract_ts) >= 2",
        "day(extract_ts) <= 2",
    ):
        merge_extracts(table, updates_df.filter(batch_filter))
    assert_matches_reference_sql(table.read(), awkward_sources, "merged_staging")


def test_order_merge_handles_out_of_order_and_duplicate_snapshots(
    spark, awkward_sources, tmp_path
):
    for batch_id, years in enumerate(("2022", "2019, 2021", "2020, 2022")):
        batch = (
            connect_duckdb(awkward_sources)
            .sql(f"FROM oms_orders WHERE year(partition_date) IN ({years})")
            .to_arrow_table()
        )
        merged_df = oms_order_merge(
            spark,
            write_sources(tmp_path / str(batch_id), oms_orders=batch),
            f"{tmp_path}/target",
        )
    assert_matches_reference_sql(merged_df, awkward_sources, "oms_order_merge")


def test_landing_adds_late_arriving_days_without_overwriting_history(spark, tmp_path):
    stored_day = date(2022, 2, 19)
    late_day = date(2022, 2, 20)
    recent_day = date(2022, 3, 2)
    for batch_id, days in enumerate(
        (
            [stored_day, stored_day, recent_day, recent_day],
            [stored_day, late_day, recent_day],
        )
    ):
        snapshots = [
            {"partition_date": datetime(day.year, day.month, day.day)} for day in days
        ]
        source_dir = write_sources(tmp_path / str(batch_id), oms_orders=snapshots)
        landed_df = oms_partitioned_landing(
            spark, source_dir, f"{tmp_path}/target", reload_from=date(2022, 3, 1)
        )
    assert_same_rows(
        landed_df.select("partition_day", "n_rows"),
        [(stored_day, 2), (late_day, 1), (recent_day, 1)],
    )


def test_snapshot_reload_overwrites_only_the_reloaded_day(spark, tmp_path):
    table = DatedTable(spark, str(tmp_path), SNAPSHOT_MONTH)
    unchanged_rows = [
        ("old", datetime(2022, 2, 28)),
        ("old", datetime(2022, 3, 1)),
        ("old", datetime(2022, 3, 1)),
    ]
    reloaded_rows = [("new", datetime(2022, 3, 2, 5))] * 2
    for rows in (
        [*unchanged_rows, ("old", datetime(2022, 3, 2))],
        reloaded_rows,
        [],
        reloaded_rows,
    ):
        overwrite_daily_snapshots(
            table,
            spark.createDataFrame(rows, "load string, partition_date timestamp_ntz"),
        )
    assert_same_rows(table.read(), unchanged_rows + reloaded_rows)


def test_verdict_changes_match_diff_of_two_full_runs(spark, sources):
    line_key = f"{ORDER_KEY_SQL}, customer_order_line_number"
    min_rule_sql = (
        f"SELECT {line_key}, min(rule_no) AS rule_no FROM ({{}}) GROUP BY ALL"
    )
    conn = connect_duckdb(sources)
    conn.execute(
        f"CREATE TABLE earlier AS {min_rule_sql.format(load_reference_sql('line_responsibility'))}"
    )
    conn.execute(
        f"CREATE OR REPLACE TABLE staging_lines AS SELECT * EXCLUDE (extract_ts) FROM ({load_reference_sql('merged_staging')})"
    )
    conn.execute(
        f"CREATE TABLE later AS {min_rule_sql.format(reference_sql_for_run('line_responsibility', '2022-04-07'))}"
    )
    rule_pairs = conn.sql(
        f"SELECT {line_key}, earlier.rule_no, later.rule_no FROM earlier FULL JOIN later USING ({line_key})"
    )
    expected = [
        (
            *key,
            old,
            new,
            "added" if old is None else "removed" if new is None else "changed",
        )
        for *key, old, new in rule_pairs.fetchall()
        if None not in key and old != new
    ]
    assert {row[-1] for row in expected} == {"added", "removed", "changed"}
    assert_same_rows(verdict_changes(spark, sources), expected)


def test_window_refresh_computes_each_published_row_once(
    spark, awkward_sources, tmp_path, monkeypatch
):
    evaluation_count = spark.sparkContext.accumulator(0)

    def count_evaluation(label):
        evaluation_count.add(1)
        return label

    def instrumented_promise_lines(*args):
        return promise_lines(*args).withColumn(
            "responsabilite", F.udf(count_evaluation)("responsabilite")
        )

    monkeypatch.setattr(
        "pledgeline.loads.publishing.promise_lines", instrumented_promise_lines
    )
    row_counts = [
        promise_window_refresh(spark, awkward_sources, str(tmp_path)).count()
        for _ in range(2)
    ]
    assert evaluation_count.value == sum(row_counts) > 0
