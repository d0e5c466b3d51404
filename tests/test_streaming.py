"""Check that streaming output matches batch output regardless of micro-batch boundaries and restarts."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pledgeline.jobs import JOBS, get_jobs_with_sql
from pledgeline.sources.dated_table import DatedTable
from pledgeline.sources.scratch import get_shared_folder
from pledgeline.stated_sql import load_reference_sql
from pledgeline.streaming.allocations import stream_allocation_landing
from pledgeline.streaming.runner import STATE_STORE_SETTING, Pace
from tests.awkward_rows import generate_edge_case_tables
from tests.support import assert_matches_reference_sql, assert_same_rows, connect_duckdb

NUM_BATCHES = 3

STREAM_SOURCES = {
    "stream_allocation_landing": ["oms_allocations"],
    "stream_first_reservation": ["oms_allocations"],
    "stream_unreserved_in_hour": ["oms_order_lines", "oms_allocations"],
    "stream_cutoff_misses": ["staging_lines"],
    "stream_order_status": ["staging_updates"],
    "stream_promise_publish": ["staging_lines"],
}


class StreamSourceSimulator:
    """Simulate a file source by writing the shuffled rows of each streamed table one batch at a time."""

    def __init__(self, folder, streamed_tables):
        self.folder, self._fed = folder, {}
        folder.mkdir()
        for name, table in generate_edge_case_tables().items():
            if name in streamed_tables:
                (folder / f"{name}.parquet").mkdir()
                self._fed[name] = table.take(
                    Random(1).sample(range(len(table)), len(table))
                )
            else:
                pq.write_table(table, folder / f"{name}.parquet")

    def deliver(self, batch_id):
        for name, table in self._fed.items():
            batch = table.take(list(range(batch_id, len(table), NUM_BATCHES)))
            pq.write_table(
                batch, self.folder / f"{name}.parquet" / f"delivery-{batch_id}.parquet"
            )


@pytest.mark.parametrize("job", STREAM_SOURCES)
def test_replay_of_written_but_uncheckpointed_batch_is_idempotent(
    spark, tmp_path, monkeypatch, job
):
    simulator = StreamSourceSimulator(tmp_path / "sources", STREAM_SOURCES[job])
    original_write = DatedTable.write

    def run_stream():
        return JOBS[job](
            spark,
            str(simulator.folder),
            str(tmp_path / "target"),
            Pace(files_per_batch=1),
        )

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise RuntimeError("stopped")

    simulator.deliver(0)
    assert_matches_reference_sql(
        run_stream(), simulator.folder, get_jobs_with_sql()[job]
    )

    simulator.deliver(1)
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patched.setattr(DatedTable, "write", write_then_fail)
        run_stream()

    simulator.deliver(2)
    assert_matches_reference_sql(
        run_stream(), simulator.folder, get_jobs_with_sql()[job]
    )
    assert (
        not spark.streams.active and spark.conf.get(STATE_STORE_SETTING, None) is None
    )


def test_ten_batches_leave_no_scratch_folders_or_state_store(spark, tmp_path):
    source_folder = tmp_path / "staging_updates.parquet"
    updates = generate_edge_case_tables()["staging_updates"]
    source_folder.mkdir()
    for batch_id in range(10):
        pq.write_table(
            updates.slice(batch_id, 1), source_folder / f"{batch_id}.parquet"
        )
    paths_before = set(Path(get_shared_folder(spark)).iterdir())
    JOBS["stream_order_status"](
        spark, str(tmp_path), f"{tmp_path}/target", Pace(files_per_batch=1)
    )
    checkpoint = tmp_path / "target" / "checkpoints" / "order_status"
    assert (checkpoint / "commits" / "9").exists() and not (
        checkpoint / "state"
    ).exists()
    assert set(Path(get_shared_folder(spark)).iterdir()) == paths_before


def test_landing_deduplicates_across_restarts_and_records_quarantine_reasons(
    spark, tmp_path
):
    simulator = StreamSourceSimulator(tmp_path / "sources", ["oms_allocations"])
    for batch_id in range(NUM_BATCHES):
        simulator.deliver(batch_id)
        landed_df = stream_allocation_landing(
            spark, str(simulator.folder), str(tmp_path / "target")
        )
    assert_matches_reference_sql(landed_df, simulator.folder, "distinct_allocations")

    quarantined_df = spark.read.parquet(f"{tmp_path}/target/quarantine")
    invalid_rows = connect_duckdb(simulator.folder).sql(
        f"""SELECT * EXCLUDE (order_id, line_id) FROM ({load_reference_sql("typed_allocations")})
            WHERE order_id IS NULL OR line_id IS NULL"""
    )
    assert_same_rows(quarantined_df.drop("reason"), invalid_rows.fetchall())
    reasons = {row.reason for row in quarantined_df.collect()}
    assert {
        "a_orderid is null",
        "a_orderid is malformed; a_orderlineid is malformed",
    } <= reasons
