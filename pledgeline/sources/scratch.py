"""Scratch storage for intermediate results that must survive executor loss.

Results are written to the shared directory configured in `spark.checkpoint.dir`.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from pledgeline.sources.folder import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# The subdirectory for DataFrames materialized within the current `short_lived_stashes` block.
_block_folder: ContextVar[str] = ContextVar("block_folder", default="")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="pledgeline-")
    if urlparse(shared_dir).path.rstrip("/") not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for jobs without an explicit target."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Truncate lineage like `checkpoint_rows`, but via Parquet, so Spark has accurate sizes for join planning.

    The result is bound to the given session. This moves a micro-batch out of the streaming query's
    session, where adaptive query execution may be disabled.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, f"{_block_folder.get()}stash")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_stashes(spark: SparkSession) -> Iterator[None]:
    """Write DataFrames materialized within the block to a temporary directory, and delete it on exit.

    Use for work such as a micro-batch, whose outputs are all written before the block exits.
    """
    subdir = f"batch-{uuid.uuid4().hex}"
    token = _block_folder.set(f"{subdir}/")
    try:
        yield
    finally:
        _block_folder.reset(token)
        Folder(spark, get_shared_folder(spark)).remove(subdir)
