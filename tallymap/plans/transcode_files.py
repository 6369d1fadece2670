"""Transcode source files from any encoding to UTF-8, for readers that only support UTF-8.

Each run publishes a new version under the output folder::

    copies/<number>_<name>    one uncompressed file for each source that is not already UTF-8
    report/                   per source: the path, size, line count and checksum of its UTF-8 file

A copy matches what Python reads from its source in text mode: any byte-order mark expected by the encoding is
stripped, and every CRLF or lone CR is normalized to LF.
"""

import re
import zlib
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymap.sinks.documents import write_entries
from tallymap.sources.encodings import UTF8, codec_name, settle
from tallymap.sources.listing import FileSet, base_name, list_files, open_files
from tallymap.storage.ranges import COMPRESSED_SUFFIXES, RangeExtractor
from tallymap.storage.versions import VersionStore, write_table

# The IEEE 802.3 CRC-32 polynomial and the polynomial x^8, both bit-reflected (lowest power in the highest bit).
_POLYNOMIAL, _ONE_BYTE = 0xEDB88320, 1 << 23


class UndecodableFileError(ValueError):
    """Raised when a file contains bytes that are invalid in its declared encoding."""


def run(
    spark: SparkSession, encodings: Mapping[str, str | None], output: str
) -> DataFrame:
    """Transcode files to UTF-8 and return the report. ``encodings`` maps each path, folder or pattern to its encoding.

    Files are numbered in path order. All files are validated before any copy is written.
    """
    source = _get_files_with_encodings(spark, encodings)
    decoding = settle(source, translate_newlines=True)
    if first_error := decoding.errors().orderBy("file_id").first():
        raise UndecodableFileError(f"{first_error.file_name}: {first_error.error}")

    is_utf8 = F.col("encoding") == UTF8
    # Range partitioning keeps adjacent blocks in one task, which then writes a contiguous range of the copy.
    blocks = decoding.blocks.where(~is_utf8).repartitionByRange(
        source.tasks, "file_id", "block"
    )
    output_name = F.regexp_replace(
        base_name(F.col("file_name")),
        rf"({'|'.join(map(re.escape, COMPRESSED_SUFFIXES))})\z",
        "",
    )
    entries = decoding.read(blocks.sortWithinPartitions("file_id", "block")).select(
        F.format_string("%06d_%s", "file_id", output_name).alias("path"),
        F.col("block").alias("serial"),
        F.coalesce(
            "data",
            F.raise_error(F.concat("file_name", F.lit(" changed while it was read"))),
        ).alias("entry"),
    )
    with VersionStore(spark, output).new() as folder:
        write_entries(entries, f"{folder}/copies")
        copies = open_files(spark, f"{folder}/copies")
        source_file_id = F.substring_index(base_name(F.col("file_name")), "_", 1).cast(
            "bigint"
        )
        file_stats = measure(
            copies.using(copies.files.withColumn("file_id", source_file_id))
        )
        file_stats = file_stats.union(
            measure(source.using(source.files.where(is_utf8)))
        )
        source_files = source.files.select(
            "file_id", "file_name", "encoding", F.col("file_size").alias("source_bytes")
        )
        report = source_files.join(
            file_stats.withColumnRenamed("file_name", "result"), "file_id"
        )
        return write_table(report, f"{folder}/report")


def measure(source: FileSet) -> DataFrame:
    """Compute ``utf8_bytes``, ``characters``, ``lines`` (LF count) and a CRC-32 ``checksum`` for each UTF-8 file."""
    blocks = source.blocks().withColumn(
        "bytes_after", F.col("file_size") - F.col("start") - F.col("size")
    )
    count_columns = ["utf8_bytes", "characters", "lines"]
    stats_extractor = RangeExtractor(
        _compute_block_stats,
        ", ".join(f"{name} bigint" for name in [*count_columns, "checksum"]),
        ["bytes_after"],
    )
    return (
        source.read(blocks, stats_extractor)
        .groupBy("file_id", "file_name")
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            F.bit_xor("checksum").alias("checksum"),
        )
    )


def _get_files_with_encodings(
    spark: SparkSession, encodings: Mapping[str, str | None]
) -> FileSet:
    paths_by_codec = {}
    for path, encoding in encodings.items():
        try:
            paths_by_codec.setdefault(codec_name(encoding), []).append(path)
        except ValueError as error:
            raise ValueError(f"{path}: {error}") from None
    codec_by_file = {}
    for codec, paths in paths_by_codec.items():
        for name in list_files(spark, paths):
            if codec_by_file.setdefault(name, codec) != codec:
                raise ValueError(
                    f"{name} is declared as both {codec_by_file[name]} and {codec}"
                )
    source = open_files(spark, list(encodings))
    declared_encodings = spark.createDataFrame(
        codec_by_file.items(), "file_name string, encoding string"
    )
    return source.using(source.files.join(declared_encodings, "file_name"))


def _compute_block_stats(block: bytes, bytes_after: int) -> tuple[int, int, int, int]:
    continuation_bytes = np.count_nonzero(np.frombuffer(block, np.uint8) >> 6 == 0b10)
    return (
        len(block),
        len(block) - continuation_bytes,
        block.count(b"\n"),
        _shift_crc(zlib.crc32(block), bytes_after),
    )


def _shift_crc(checksum: int, bytes_after: int) -> int:
    """Return a block's contribution to its file's checksum. CRCs are linear, so contributions combine with XOR."""
    power = _ONE_BYTE
    while bytes_after:
        if bytes_after & 1:
            checksum = _gf2_multiply(checksum, power)
        power = _gf2_multiply(power, power)
        bytes_after = bytes_after >> 1
    return checksum


def _gf2_multiply(left: int, right: int) -> int:
    product = 0
    for bit in reversed(range(32)):
        product ^= right * (left >> bit & 1)
        right = (right >> 1) ^ (_POLYNOMIAL * (right & 1))
    return product
