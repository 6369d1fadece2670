"""Write and read many explicitly named files on the executors.

Spark's built-in writers generate their own file names and cannot nest rows in a single JSON value. This module
splits a large document into chunks that are sorted and serialized in parallel, but still produces one file.
See ``drafts`` for how files are staged and committed to their final paths.

A Parquet index alongside the files records each file's key, entry count, size and digest. Readers use the index
to avoid directory listings, split large files across tasks, and reject files that have been modified.
"""

import hashlib
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymap.session import shuffle_partitions
from tallymap.sinks.drafts import FILE_METADATA_FIELDS, Drafts, FileFraming
from tallymap.sinks.paths import CODE_CHARACTERS, check_template, key_to_path
from tallymap.storage import files
from tallymap.storage.folders import Folder
from tallymap.storage.ranges import BLOCK_BYTES, RangeExtractor, RangeReader
from tallymap.storage.task_files import TaskFolder

PART_BYTES = BLOCK_BYTES

# Reasons a file can fail validation against its index entry.
MISSING = "missing"
WRONG_SIZE = "wrong_size"
WRONG_DIGEST = "wrong_digest"

_INDEX_PATH = "_index/documents"
# Number of low bits in monotonically_increasing_id() that hold the row number within a partition.
_ROW_BITS = 33


def write_documents(
    rows: DataFrame,
    folder: str,
    template: str,
    *,
    key: Sequence[str],
    order: Sequence[str],
    entry: Column,
    frame: FileFraming,
    expected: DataFrame | None = None,
    plain: str = CODE_CHARACTERS,
    part_bytes: int = PART_BYTES,
    stretch_positions: int | None = None,
) -> None:
    """Write one document per ``key`` under ``folder``, serializing each row with the ``entry`` expression.

    ``template`` is the document's relative path, with a ``{column}`` placeholder for each key column; nulls
    are rendered as ``None``. Keys in ``expected`` get a document even if they have no rows, and an empty ``key``
    always produces one document. Output is deterministic as long as rows that tie on ``order`` have equal entries.

    Chunk boundaries are chosen by sampling the rows. If the first ``order`` column is a per-document row number
    with few gaps, set ``stretch_positions`` to the number of positions per chunk to skip the sampling pass.
    """
    spark = rows.sparkSession
    check_template(template, key, plain)
    df = rows.withColumn("_filled", F.lit(True))
    if not key or expected is not None:
        placeholders = (
            expected.select(*key) if key else spark.range(1, numPartitions=1).select()
        )
        df = df.unionByName(
            placeholders.withColumn("_filled", F.lit(False)), allowMissingColumns=True
        )
    partitioned_df = (
        _partition_by_position(df, key, order, stretch_positions)
        if stretch_positions
        else _partition_by_range(df, key, order)
    )
    entry_bytes = F.when(F.col("_filled"), entry).cast("binary").alias("entry")
    entries = partitioned_df.select(
        *key,
        key_to_path(template, plain).alias("path"),
        F.col("_serial").alias("serial"),
        entry_bytes,
    )
    write_entries(entries, folder, frame, part_bytes)


def write_entries(
    entries: DataFrame,
    folder: str,
    frame: FileFraming = FileFraming(),
    part_bytes: int = PART_BYTES,
) -> None:
    """Publish ``entries`` as files using ``Drafts.write``. The index is committed once all files are in place."""
    if files.exists(entries.sparkSession, f"{folder}/{_INDEX_PATH}"):
        raise FileExistsError(f"{folder} holds published documents already")
    with Drafts(Folder.make(entries.sparkSession, folder)) as drafts:
        index = drafts.write(entries, frame, part_bytes, publish=True).drop("draft")
        # Hex digests make up most of the index. Zstandard halves their size, which Snappy cannot.
        index.write.parquet(f"{folder}/{_INDEX_PATH}", compression="zstd")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the key columns, relative ``path`` and ``FILE_METADATA_FIELDS`` of every document under ``folder``."""
    return spark.read.parquet(f"{folder}/{_INDEX_PATH}")


def read_documents(
    spark: SparkSession,
    folder: str,
    index_subset: DataFrame | None = None,
    frame: FileFraming | None = None,
) -> DataFrame:
    """Read the key, ``path`` and ``body`` of every indexed document, or only those in ``index_subset``.

    Given the ``frame`` it was written with, a large file is split across several rows. Each row is a valid
    standalone document, and ``entries_before`` is the number of entries that precede it in the file.

    Evaluating the result fails if a file is missing or has been modified.
    """
    index = read_index(spark, folder) if index_subset is None else index_subset
    if frame is None:
        whole_file_part = F.struct(F.lit(0), "size", F.lit(0), "entries", "sha256")
        index = index.withColumn(
            "parts", F.array(whole_file_part).cast(FILE_METADATA_FIELDS["parts"])
        )
        frame = FileFraming()
    parts = read_parts(
        Folder(spark, folder), list_parts(index).repartition(shuffle_partitions(spark))
    )
    trimmed_data = F.substr(
        "data", F.lit(1), F.col("size") - len(frame.separator.encode())
    ).cast("string")
    with_closing = F.when(
        F.col("start") + F.col("size") < F.col("written"),
        F.concat(trimmed_data, F.lit(frame.closing)),
    )
    opening = F.when(F.col("serial") > 0, frame.opening).otherwise("")
    body = F.concat(opening, with_closing.otherwise(F.col("data").cast("string")))
    return parts.select(
        *index.drop(*FILE_METADATA_FIELDS).columns, "entries_before", body.alias("body")
    )


def list_parts(index: DataFrame) -> DataFrame:
    """Explode the index into one byte range per part, numbered by ``serial``. ``written`` is the total file size."""
    passthrough_columns = index.drop(*FILE_METADATA_FIELDS).columns
    parts = index.select(
        *passthrough_columns,
        F.col("size").alias("written"),
        F.posexplode("parts").alias("serial", "_part"),
    )
    return parts.select(*passthrough_columns, "written", "serial", "_part.*")


def read_parts(folder: Folder, parts: DataFrame) -> DataFrame:
    """Read each part's bytes into a ``data`` column, failing on any missing or corrupt part."""
    reason = _corruption_reason(F.sha2("data", 256))
    error = F.raise_error(
        F.concat(F.lit(f"damaged document {folder.path}/"), "path", F.lit(": "), reason)
    )
    return (
        folder.reader()
        .read(parts)
        .where(F.when(reason.isNull(), True).otherwise(error))
    )


def stream_parts(
    folder: TaskFolder, path: str, expected_size: int, parts: list[dict]
) -> Iterator[bytes]:
    """Yield the bytes of one file's parts within the calling task, with the same validation as ``read_parts``."""
    for part in parts:
        actual_size, data = folder.read(path, part["start"], part["size"])
        if actual_size != expected_size or _digest(data)[0] != part["sha256"]:
            reason = (
                MISSING
                if actual_size is None
                else WRONG_SIZE if actual_size != expected_size else WRONG_DIGEST
            )
            raise OSError(f"damaged document {folder.root}/{path}: {reason}")
        yield data


def find_corrupt_documents(folder: Folder, index: DataFrame) -> DataFrame:
    """Return the ``path`` and corruption reason (``damage``) of each file that does not match ``index``."""
    return _find_corrupt_files(folder.reader(), index)


def filter_intact_drafts(folder: Folder, draft_index: DataFrame) -> DataFrame:
    """Filter the output of one ``Drafts.write`` call to rows whose draft file still exists and is unmodified."""
    corrupt_files = _find_corrupt_files(
        folder.draft_reader(draft_index), draft_index.withColumn("path", F.col("draft"))
    )
    return draft_index.join(
        corrupt_files.withColumnRenamed("path", "draft"), "draft", "anti"
    )


def _find_corrupt_files(reader: RangeReader, index: DataFrame) -> DataFrame:
    parts = list_parts(index.select("path", *FILE_METADATA_FIELDS)).repartition(
        shuffle_partitions(index.sparkSession)
    )
    digests = reader.read(parts, RangeExtractor(_digest, "found string"))
    return (
        digests.select("path", _corruption_reason(F.col("found")).alias("damage"))
        .where(F.isnotnull("damage"))
        .distinct()
    )


def _partition_by_range(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    # Creating a file is expensive however small it is, so partitions with many files must not be coalesced by size.
    num_partitions_arg = [shuffle_partitions(rows.sparkSession)] if key else []
    partitioned_df = rows.repartitionByRange(
        *num_partitions_arg, *key, "_filled", *order
    ).sortWithinPartitions(*key, "_filled", *order)
    return partitioned_df.withColumn("_serial", F.monotonically_increasing_id())


def _partition_by_position(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], chunk_size: int
) -> DataFrame:
    chunked_df = rows.withColumn(
        "_stretch", F.expr(f"coalesce({order[0]} div {chunk_size}, 0)")
    )
    chunked_df = chunked_df.repartition(
        shuffle_partitions(rows.sparkSession), *key, "_stretch"
    )
    sequence_number = F.expr(
        f"_stretch * {1 << _ROW_BITS} + monotonically_increasing_id() % {1 << _ROW_BITS}"
    )
    return chunked_df.sortWithinPartitions(*key, "_stretch", *order).withColumn(
        "_serial", sequence_number
    )


def _digest(data: bytes) -> tuple[str]:
    return (hashlib.sha256(data).hexdigest(),)


def _corruption_reason(digest: Column) -> Column:
    return (
        F.when(F.isnull("file_size"), MISSING)
        .when(F.col("file_size") != F.col("written"), WRONG_SIZE)
        .when(digest != F.col("sha256"), WRONG_DIGEST)
    )
