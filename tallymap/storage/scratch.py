"""Intermediate results in the cluster's shared checkpoint folder."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# The Parquet reader loads thousands of rows per batch but at most one row group, so small row groups limit memory use.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 16,
}


def checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. A cluster has to name one, since
    executors can only share, and survive each other through, shared storage.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tallymap-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique folder path in shared storage, without creating the folder."""
    return f"{checkpoint_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage and truncate the lineage."""
    checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def stage_table(
    rows: DataFrame, purpose: str = "table", large_rows: bool = False
) -> DataFrame:
    """Like ``materialize``, but use Parquet for compression, size statistics and column pruning.

    Set ``large_rows`` if individual rows may be megabytes in size.
    """
    folder = scratch_folder(rows.sparkSession, purpose)
    rows.write.options(**(_SMALL_ROW_GROUP_OPTIONS if large_rows else {})).parquet(
        folder, compression="zstd"
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
