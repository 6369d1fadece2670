"""Rank rows within groups of any size, without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymap.operators.joins import join_by_key
from tallymap.storage.scratch import materialize


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    position_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Spark also applies a small literal limit on a row number before the shuffle, so each input
    partition sends at most ``n`` rows of a hot group. Larger limits fall back to ``with_row_number``.
    """
    if n < int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            position_col,
            F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)),
        )
    else:
        ranked = with_row_number(df, group_cols, order, position_col)
    return ranked.where(F.col(position_col) <= n)


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    position_col: str = "position",
    group_size: str | None = None,
) -> DataFrame:
    """Number each group's rows 1..N by ``order``. If ``group_size`` is given, add N as a column of that name.

    Rows are sorted in evenly sized range partitions, so a hot group spans many tasks. Only the partition
    row counts are then accumulated per group. The sorted rows are checkpointed, because the range
    boundaries are sampled and both steps must see the same ones.
    """
    if not group_cols:
        # A constant key avoids Spark's unpartitioned window warning; the window has only one row per range.
        return with_row_number(
            df.withColumn("_all", F.lit(0)), ["_all"], order, position_col, group_size
        ).drop("_all")
    sorted_df = materialize(
        df.repartitionByRange(*group_cols, *order)
        .sortWithinPartitions(*group_cols, *order)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    group_window = Window.partitionBy(*group_cols)
    rows_before = F.sum("_rows").over(group_window.orderBy("_range")) - F.col("_rows")
    size_cols = (
        [F.sum("_rows").over(group_window).alias(group_size)] if group_size else []
    )
    offsets = (
        sorted_df.groupBy(*group_cols, "_range")
        .agg(F.count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .select(
            *group_cols,
            "_range",
            (rows_before + 1 - F.col("_first")).alias("_offset"),
            *size_cols
        )
    )
    return (
        join_by_key(sorted_df, offsets, [*group_cols, "_range"])
        .withColumn(position_col, F.col("_serial") + F.col("_offset"))
        .drop("_range", "_serial", "_offset")
    )


def with_skew_aware_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    position_col: str,
    hot_keys: list[int],
) -> DataFrame:
    """Number rows like ``with_row_number``, given the hashes of the hot groups from ``find_hot_keys``.

    Only hot groups are range-partitioned. Any other group fits in one task and needs no sample, checkpoint or join.
    """
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*group_cols).orderBy(*order))
        .cast("bigint")
    )
    if not hot_keys:
        return df.withColumn(position_col, row_number)
    is_hot = F.xxhash64(*group_cols).isin(hot_keys)
    non_hot_df = df.where(~is_hot).withColumn(position_col, row_number)
    return non_hot_df.unionByName(
        with_row_number(df.where(is_hot), group_cols, order, position_col)
    )


def exact_median(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's exact ``median`` and its row count as ``values``.

    Spark's built-in ``median`` holds all of a group's distinct values in one task's memory.
    """
    ranked = with_row_number(
        df.select(*group_cols, value_col), group_cols, [value_col], group_size="values"
    )
    is_middle_row = F.abs(2 * F.col("position") - F.col("values") - 1) <= 1
    return (
        ranked.where(is_middle_row)
        .groupBy(*group_cols, "values")
        .agg(F.avg(value_col).alias("median"))
    )
