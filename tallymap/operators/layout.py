"""Partition rows by municipality into tasks of bounded size.

A municipality's rows repeat a few long strings: place names, addresses and candidates. Hash partitioning on the
full key scatters them, which hurts compression. Co-located, they compress well in both shuffle and Parquet files,
and any number of aggregations, windows and joins can reuse one shuffle if their keys include ``TASK``.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymap.operators.joins import HOT_KEY_ROWS
from tallymap.session import shuffle_partitions

TASK = "_task"
TASK_ROWS = 500_000


@dataclass(frozen=True)
class Layout:
    """The partition count (``tasks``) and hashes of the ``hot`` municipalities, with at least ``hot_rows`` rows."""

    tasks: int
    hot: list[int]
    hot_rows: int

    @classmethod
    def of(cls, lines: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> "Layout":
        """Build a layout from the row counts of ``lines``, reading only the municipality column."""
        spark = lines.sparkSession
        row_counts = _count_rows_by_key(lines, ["cd_municipio"], hot_rows)
        min_tasks = min(
            shuffle_partitions(spark), 2 * spark.sparkContext.defaultParallelism
        )
        num_tasks = max(min_tasks, math.ceil(sum(row_counts.values()) / TASK_ROWS))
        return cls(num_tasks, sorted(row_counts.keys() - {None}), hot_rows)

    def deal(self, rows: DataFrame, split_key: Sequence[str]) -> DataFrame:
        """Assign ``TASK`` and repartition by municipality, or by ``split_key`` for hot municipalities."""
        partition_hash = F.when(self._is_hot(), F.xxhash64(*split_key)).otherwise(
            F.xxhash64("cd_municipio")
        )
        return self.send(
            rows.withColumn(TASK, F.pmod(partition_hash, self.tasks).cast("int"))
        )

    def send(self, rows: DataFrame) -> DataFrame:
        """Repartition using the existing ``TASK`` column as the partition id."""
        return rows.repartitionById(self.tasks, TASK)

    def aggregate(
        self,
        rows: DataFrame,
        split_key: Sequence[str],
        group_cols: Sequence[str],
        *aggs: Column,
    ) -> DataFrame:
        """Repartition ``rows`` with ``deal``, then aggregate by ``split_key`` and ``group_cols``.

        Hot keys are pre-aggregated before repartitioning, so ``aggs`` must be able to re-aggregate their own output.
        """
        key = [*split_key, *group_cols]
        row_counts = (
            _count_rows_by_key(rows.where(self._is_hot()), split_key, self.hot_rows)
            if self.hot
            else {}
        )
        if hot_keys := sorted(row_counts.keys() - {None}):
            is_hot = F.xxhash64(*split_key).isin(hot_keys)
            rows = rows.where(~is_hot).unionByName(
                rows.where(is_hot).groupBy(*key).agg(*aggs)
            )
        return self.deal(rows, split_key).groupBy(*key, TASK).agg(*aggs)

    def join(
        self, rows: DataFrame, other: DataFrame, key: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Co-partition both sides and join them on ``key``, which must include the municipality."""
        return join_dealt(self.deal(rows, key), self.deal(other, key), key, how).drop(
            TASK
        )

    def _is_hot(self) -> Column:
        return F.xxhash64("cd_municipio").isin(self.hot)


def join_dealt(
    rows: DataFrame, other: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe hash join of inputs partitioned by the same layout. ``other``, the smaller, is the build side."""
    renamed = {name: f"_other_{name}" for name in (*key, TASK)}
    conditions = [F.col(name).eqNullSafe(F.col(renamed[name])) for name in key]
    build_side = other.withColumnsRenamed(renamed).hint("shuffle_hash")
    return rows.join(
        build_side, [*conditions, F.col(TASK) == F.col(renamed[TASK])], how
    ).drop(*renamed.values())


def _count_rows_by_key(
    rows: DataFrame, key: Sequence[str], min_rows: int
) -> dict[int | None, int]:
    """Return row counts by key hash. Keys with fewer than ``min_rows`` rows are summed under None."""
    hot_key_hash = F.when(F.col("count") >= min_rows, F.col("hash"))
    return dict(
        rows.groupBy(F.xxhash64(*key).alias("hash"))
        .count()
        .groupBy(hot_key_hash)
        .sum("count")
        .collect()
    )
