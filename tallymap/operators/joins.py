"""Join helpers for nullable keys, skewed keys and size-based broadcasting."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.session import shuffle_partitions

MAX_BROADCAST_BYTES = 128 << 20
HOT_KEY_ROWS = 100_000


def join_by_key(
    rows: DataFrame, other: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the ``key`` columns with null-safe equality, keeping the left side's key columns.

    Also use this to join an aggregate back to its source rows when groups may be skewed. With
    plain equality, Spark would reuse the aggregate's partitioning, which prevents adaptive query
    execution (AQE) from splitting skewed partitions. Null-safe equality gives each side its own
    shuffle, so Spark broadcasts the aggregate if it is small at runtime and splits hot keys otherwise.
    """
    aliases = {name: f"_other_{name}" for name in key}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return rows.join(other.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def find_hot_keys(
    counts: DataFrame, key: Sequence[str], rows: str, min_rows: int = HOT_KEY_ROWS
) -> list[int]:
    """Return hashes of the keys with the highest ``rows`` counts, up to two per shuffle partition.

    Any other key therefore has fewer than ``min_rows`` rows, or at most half those of an average partition.
    """
    hot_keys = (
        counts.where(F.col(rows) >= min_rows)
        .select(F.xxhash64(*key).alias("hash"), rows)
        .distinct()
    )
    return [
        row.hash
        for row in hot_keys.orderBy(F.desc(rows)).take(
            2 * shuffle_partitions(counts.sparkSession)
        )
    ]


def join_salted(
    rows: DataFrame,
    other: DataFrame,
    key: Sequence[str],
    hot_keys: list[int],
    salt_by: str,
    join: Callable = join_by_key,
) -> DataFrame:
    """Run an inner ``join``, salting hot keys by ``salt_by`` to spread their rows across partitions.

    ``hot_keys`` holds the key hashes returned by ``find_hot_keys``.
    """
    if not hot_keys:
        return join(rows, other, key)
    salt_count = F.when(
        F.xxhash64(*key).isin(hot_keys), shuffle_partitions(rows.sparkSession)
    ).otherwise(1)
    salted = rows.withColumn("_salt", F.pmod(F.hash(salt_by), salt_count))
    replicated = other.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return join(salted, replicated, [*key, "_salt"]).drop("_salt")


def crowded_buckets(
    entries: DataFrame, bucket_key: Sequence[str], rows_per_shard: int
) -> DataFrame:
    """Return the buckets with more than ``rows_per_shard`` entries and the number of shards each needs."""
    shard_counts = entries.groupBy(*bucket_key).agg(
        F.ceil(F.count("*") / rows_per_shard).alias("_shards")
    )
    return shard_counts.where(F.col("_shards") > 1)


def join_buckets(
    probes: DataFrame,
    entries: DataFrame,
    bucket_key: Sequence[str],
    hot_buckets: DataFrame,
) -> DataFrame:
    """Join probes to the entries in their bucket, producing candidate pairs for exact verification.

    A bucket with many rows on both sides becomes expensive long before it is large in bytes, which is
    all that AQE measures. Entries in ``hot_buckets`` (see ``crowded_buckets``) are therefore sharded
    across tasks, and their probes are replicated to every shard. The ``bucket_key`` columns must have
    the same types on both sides.
    """
    shard_count = F.coalesce("_shards", F.lit(1))
    # Join on a single hash. With a composite key, Spark would drop the constant columns and then
    # shuffle again. ``between`` filters out hash collisions without becoming part of the join key.
    aliases = {name: f"_entry_{name}" for name in (*bucket_key, "_shard")}
    key_hash = F.xxhash64(*aliases)
    collision_checks = [
        F.col(name).between(F.col(alias), F.col(alias))
        for name, alias in aliases.items()
    ]
    sharded_entries = (
        join_by_key(entries, hot_buckets, bucket_key, "left")
        .select(
            *entries.columns,
            F.pmod(F.xxhash64(*entries.columns), shard_count).alias("_shard"),
        )
        .withColumn("_entry_slot", key_hash)
        .withColumnsRenamed(aliases)
    )
    return (
        join_by_key(probes, hot_buckets, bucket_key, "left")
        .select(
            *probes.columns,
            F.explode(F.sequence(F.lit(0), shard_count - 1)).alias("_shard"),
        )
        .withColumn("_slot", key_hash)
        .repartition(shuffle_partitions(probes.sparkSession), "_slot")
        # Force a sort-merge join: a broadcast would limit parallelism to the other side's few partitions.
        .hint("merge")
        .join(
            sharded_entries, [F.col("_slot") == F.col("_entry_slot"), *collision_checks]
        )
        .select(*probes.columns, *entries.drop(*bucket_key).columns)
    )


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if ``rows`` fits in ``max_bytes``; otherwise leave it to a shuffle join.

    AQE makes the same decision, but only after shuffling the other side. Use this for joins where
    that side is raw file content. ``rows`` should be cheap to read twice.
    """
    size_bytes = rows.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return F.broadcast(rows) if (size_bytes or 0) <= max_bytes else rows
