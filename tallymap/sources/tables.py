"""Helpers for reading Parquet tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymap.schemas import TABLE_SCHEMAS, to_ddl


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        table_path(data_dir, name)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    return spark.range(0).select(F.inline(F.array().cast(f"array<struct<{schema}>>")))


def ensure_parallelism(df: DataFrame, source: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism if its ``source`` has too few partitions to use all cores.

    Intended for rows exploded from a few large files, ahead of expensive parsing. This is a no-op
    when the source has enough partitions, so large inputs are never shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if source.rdd.getNumPartitions() < parallelism
        else df
    )


def is_table_path(path: str) -> bool:
    """Check for the Parquet suffix, which jobs use to distinguish a table of raw files from standalone files."""
    return path.rstrip("/").endswith(".parquet")
