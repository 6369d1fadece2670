"""Shared streaming job components: a source, a checkpoint and an idempotent table sink.

None of the jobs sets a watermark. Sections can report hours late and corrections days late, and
they must still count. State is bounded by the election itself: its sections, places and ballots.
"""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallymap.operators.joins import join_by_key
from tallymap.storage import files
from tallymap.storage.batch_table import BatchTable

# Keep state on disk rather than on the executor heap. Session settings override these defaults.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

_QUERY_START_LOCK = threading.Lock()


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read Parquet files arriving in ``source_dir`` as a stream."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(schema).options(**options).parquet(source_dir)


@dataclass(frozen=True)
class StreamJob:
    """A change stream and the function that writes each micro-batch to ``table``.

    Spark replays the last batch on restart. The table commits each batch under its ID as the final
    step of ``apply``, so a replayed batch is either already committed or reprocessed in full.
    """

    changes: DataFrame
    table: BatchTable
    apply: Callable[[DataFrame, int], None]
    output_mode: str = "update"

    def start(
        self, interval: str | None = None, state_partitions: int | None = None
    ) -> StreamingQuery:
        """Trigger a micro-batch every ``interval``, or process available data and stop if it is unset.

        Every micro-batch opens every state partition, so a partition count tuned for batch jobs can
        be far too high. ``state_partitions`` overrides it and cannot change after the first run.
        """
        spark = self.changes.sparkSession
        checkpoint = f"{self.table.root}/_checkpoint"
        if self.table.exists() and not files.exists(spark, checkpoint):
            # Batch IDs would reset, so new batches would be mistaken for replays and skipped.
            raise FileNotFoundError(
                f"{checkpoint} is gone; rebuild the table under a new folder"
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.changes.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .foreachBatch(self._apply_once)
        )
        with _state_settings(spark, state_partitions):
            return writer.start()

    def catch_up(self, state_partitions: int | None = None) -> None:
        self.start(state_partitions=state_partitions).awaitTermination()

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            _drain(batch_df)
        else:
            self.apply(batch_df, batch_id)


def stored(
    changes: DataFrame,
    root: str,
    key_columns: Sequence[str] = (),
    output_mode: str = "update",
) -> StreamJob:
    """Build a job that upserts ``changes`` by ``key_columns``, or appends them if no key is given."""
    table = BatchTable(changes.sparkSession, root, key_columns)
    return StreamJob(changes, table, table.write, output_mode)


def build_derived_job(
    changes: DataFrame,
    root: str,
    key_columns: Sequence[str],
    group_columns: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    initial: DataFrame | None = None,
) -> StreamJob:
    """Build a job for results that need more than one aggregation.

    ``changes`` is a streaming aggregate by ``key_columns`` and is upserted into a fact table. After
    each batch, ``transform`` receives all facts for the affected groups, and its output replaces
    those groups' existing rows. ``initial`` provides rows for groups that have not been updated yet.
    """
    spark = changes.sparkSession
    fact_table = BatchTable(spark, f"{root}/facts", key_columns, group_columns)
    result_table = BatchTable(spark, root, group_columns)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if fact_table.has_batch(batch_id):
            _drain(batch_df)
        fact_table.write(batch_df, batch_id)
        affected_groups = (
            fact_table.read_batch(batch_id).select(*group_columns).distinct()
        )
        result_df = transform(fact_table.read_groups(affected_groups))
        if initial is not None and not result_table.exists():
            result_df = result_df.unionByName(
                join_by_key(initial, affected_groups, group_columns, "anti")
            )
        result_table.write(result_df, batch_id)

    return StreamJob(changes, result_table, process_batch)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would shuffle every duplicate of a hot row to one task, whereas partial
    aggregation combines them before the shuffle. The timestamp is per batch and stable across replays.
    """
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_new"))
        .where("_new")
        .drop("_new")
    )


def _drain(batch_df: DataFrame) -> None:
    """Evaluate a batch and discard its output. Spark commits state only when the batch is consumed."""
    batch_df.write.format("noop").mode("append").save()


@contextmanager
def _state_settings(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Temporarily apply state settings during query startup, when the query copies the session config."""
    with _QUERY_START_LOCK:
        settings = {
            name: spark.conf.get(name, default)
            for name, default in STATE_DEFAULTS.items()
        }
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
