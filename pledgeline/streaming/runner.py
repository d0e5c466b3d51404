"""Helpers to start streaming queries and await their termination."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from pledgeline.sources.scratch import short_lived_stashes
from pledgeline.sources.tables import read_stream

STATE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class Pace:
    """Streaming trigger settings. By default, a job processes all available data in one micro-batch and stops.

    Attributes:
        files_per_batch: the maximum number of files per micro-batch.
        every: a processing-time interval such as "5 minutes"; if set, the job polls at that interval until stopped.
    """

    files_per_batch: int | None = None
    every: str | None = None

    def read(self, spark: SparkSession, source_dir: str, table: str) -> DataFrame:
        """Read a source table as a stream."""
        return read_stream(spark, source_dir, table, self.files_per_batch)

    def run(
        self, spark: SparkSession, target: str, **writers: DataStreamWriter
    ) -> None:
        """Run the named streaming queries concurrently until all terminate. If one fails, stop the others."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        active_queries = []
        try:
            with _state_defaults(spark):
                for name, writer in writers.items():
                    checkpointed_writer = writer.option(
                        "checkpointLocation", f"{target}/checkpoints/{name}"
                    )
                    active_queries.append(
                        checkpointed_writer.trigger(**trigger).start()
                    )
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in active_queries:
                query.stop()


AVAILABLE_NOW = Pace()


def foreach_batch_writer(
    stream_df: DataFrame, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls `write_batch` with each micro-batch and its ID, then deletes its scratch data."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_stashes(stream_df.sparkSession):
            write_batch(batch_df, batch_id)

    return stream_df.writeStream.foreachBatch(process_batch)


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply state store defaults to queries started within the block, unless already set on the session.

    State is kept on disk in RocksDB because it never expires. Every micro-batch opens and commits one
    store per state partition, so local sessions use one partition per core instead of Spark's default of 200.
    """
    sc = spark.sparkContext
    defaults = {STATE_STORE_SETTING: DISK_STATE_STORE}
    if sc.master.startswith("local"):
        defaults[STATE_PARTITIONS_SETTING] = str(sc.defaultParallelism)
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
