"""DataFrame helpers for adding result columns while preserving the input columns."""

from collections.abc import Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymap.session import shuffle_partitions
from tallymap.storage.row_tasks import to_record_batch
from tallymap.storage.scratch import stage_table

_MIN_SALTED_ROWS = 100
_KEYS_PER_WORD = 4
# Per-row overhead in a join's hash table, excluding the row's values.
_JOIN_ROW_BYTES = 64


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from driver rows via Arrow. A plain list would start extra Python workers on each executor."""
    batch = to_record_batch(list(rows), to_arrow_schema(StructType.fromDDL(schema)))
    return spark.createDataFrame(pa.Table.from_batches([batch]))


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = "_result"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate ``struct_col`` once per row and add its fields as columns."""
    temp_name = unused_column_name(df)
    struct_df = df.withColumn(temp_name, struct_col)
    fields = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def lookup_join(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join ``lookup_df``, adding the matching row as the struct ``output_col``, or null if there is no match.

    ``join_key`` is matched against the ``key`` column of ``lookup_df``, which must be unique. The join is null-safe.
    """
    struct_df = lookup_df.select(F.struct("*").alias(output_col))
    return df.join(struct_df, join_key.eqNullSafe(F.col(output_col)["key"]), "left")


def salted_lookup_join(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    output_col: str,
    salt_by: Column,
) -> DataFrame:
    """Run ``lookup_join`` with salting for skewed keys.

    ``lookup_df`` is read multiple times and must hold each key's row count in ``n_rows``.
    A key with more than half an average partition's rows is salted with a hash of ``salt_by``.
    There are at most two such keys per partition, which bounds the size of the hot-key broadcast.
    """
    total_rows = lookup_df.agg(F.sum("n_rows")).first()[0] or 0
    skew_threshold = max(
        _MIN_SALTED_ROWS, total_rows // (2 * shuffle_partitions(df.sparkSession))
    )
    hot_keys_df = (
        lookup_df.where(F.col("n_rows") > skew_threshold)
        .groupBy(F.xxhash64("key").alias("key"))
        .agg(F.ceil(F.sum("n_rows") / skew_threshold).alias("salts"))
    )
    hot_keys_df = F.broadcast(hot_keys_df)
    hot_key_col = unused_column_name(df.withColumn(output_col, F.lit(0)))
    n_salts = F.coalesce(F.col(hot_key_col)["salts"], F.lit(1))
    salted_lookup_df = (
        lookup_join(lookup_df, F.xxhash64("key"), hot_keys_df, hot_key_col)
        .select(
            *lookup_df.columns,
            F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("salt")
        )
        .select(F.struct("*").alias(output_col))
    )
    join_condition = join_key.eqNullSafe(F.col(output_col)["key"]) & (
        F.pmod(F.xxhash64(salt_by), n_salts) == F.col(output_col)["salt"]
    )
    return (
        lookup_join(df, F.xxhash64(join_key), hot_keys_df, hot_key_col)
        .join(salted_lookup_df, join_condition, "left")
        .drop(hot_key_col)
    )


def selective_lookup_join(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    output_col: str,
    max_bytes: int,
) -> DataFrame:
    """Run ``lookup_join`` on wide rows, avoiding a shuffle of unmatched rows where possible.

    ``lookup_df`` is broadcast if it fits in ``max_bytes``. Otherwise a Bloom filter of its keys is broadcast under the
    same limit, and rows it rejects bypass the join. ``join_key`` must have the same type as the lookup key.
    """
    lookup_df = stage_table(lookup_df, "looked-up")
    n_keys, estimated_bytes = lookup_df.agg(
        F.count("*"), F.sum(F.octet_length(F.to_json(F.struct("*"))) + _JOIN_ROW_BYTES)
    ).first()
    if (estimated_bytes or 0) <= max_bytes:
        return lookup_join(df, join_key, F.broadcast(lookup_df), output_col)

    def word_index(value: Column) -> Column:
        return F.pmod(
            F.xxhash64(value),
            max(1, min(n_keys // _KEYS_PER_WORD, max_bytes // _JOIN_ROW_BYTES)),
        )

    def bit_mask(value: Column) -> Column:
        one = F.lit(1).cast("long")
        return reduce(
            Column.bitwiseOR,
            (
                F.call_function("shiftleft", one, F.hash(value, F.lit(n)))
                for n in range(3)
            ),
        )

    bloom_df = lookup_df.groupBy(word_index(F.col("key")).alias("word")).agg(
        F.bit_or(bit_mask(F.col("key"))).alias("bits")
    )
    probed_df = lookup_join(
        df,
        word_index(join_key),
        F.broadcast(bloom_df.withColumnRenamed("word", "key")),
        output_col,
    )
    might_match = (
        F.col(output_col)["bits"]
        .bitwiseAND(bit_mask(join_key))
        .eqNullSafe(bit_mask(join_key))
    )
    joined_df = lookup_join(
        probed_df.where(might_match).drop(output_col), join_key, lookup_df, output_col
    )
    return joined_df.union(
        probed_df.where(~might_match).withColumn(output_col, F.lit(None))
    )
