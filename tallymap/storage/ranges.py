"""Read byte ranges of files in Spark tasks.

A range is a row with a ``path``, a ``start`` and a ``size``. Any metadata that a task needs, such as the
parser state at the start of the range, is joined to that small row before reading. File contents are
therefore neither shuffled nor staged, as long as tasks can open the files directly.

Otherwise, Spark's own reader copies the bytes into a staging table of chunks, and ranges are joined to that.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymap.storage.row_tasks import map_rows
from tallymap.storage.scratch import stage_table
from tallymap.storage.task_files import TaskFolder

BLOCK_BYTES = 4 << 20

# Extensions of the files that Spark's reader decompresses automatically.
COMPRESSED_SUFFIXES = (
    ".bz2",
    ".deflate",
    ".gz",
    ".gzip",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)

_CHUNK_KEY = ["path", "split", "serial"]
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}".encode()


def max_partition_bytes(spark: SparkSession) -> int:
    """The setting ``spark.sql.files.maxPartitionBytes``, as a number."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def block_bytes(spark: SparkSession) -> int:
    """Return the number of bytes of a file that a task buffers at a time."""
    return min(BLOCK_BYTES, max_partition_bytes(spark))


def _identity(data: bytes) -> tuple[bytes]:
    return (data,)


@dataclass(frozen=True)
class RangeExtractor:
    """A per-range transform: ``function`` maps the bytes and the ``inputs`` columns to the columns in ``schema``."""

    function: Callable[..., tuple] = _identity
    schema: str = "data binary"
    inputs: Sequence[str] = ()


@dataclass(frozen=True)
class DirectReader:
    folder: TaskFolder

    def with_sizes(self, files_df: DataFrame) -> DataFrame:
        """Add the ``file_size`` of each ``path``, or null if the file is missing."""
        return map_rows(
            files_df,
            lambda path: (self.folder.size(path),),
            ["path"],
            "file_size bigint",
        )

    def read(
        self, ranges_df: DataFrame, extractor: RangeExtractor = RangeExtractor()
    ) -> DataFrame:
        """Add the current ``file_size`` and the ``extractor`` output. Ranges are truncated at end of file."""

        def read_range(path: str, start: int, size: int, *inputs) -> tuple:
            file_size, data = self.folder.read(path, start, size)
            return file_size, *extractor.function(data, *inputs)

        input_cols = ["path", "start", "size", *extractor.inputs]
        return map_rows(
            ranges_df.drop("file_size"),
            read_range,
            input_cols,
            f"file_size bigint, {extractor.schema}",
            "size",
        )


@dataclass(frozen=True)
class StagedReader:
    """A ``DirectReader`` equivalent backed by staged file chunks (``pieces``) and their offsets (``layout``)."""

    pieces: DataFrame
    layout: DataFrame

    @classmethod
    def of(cls, chunks_df: DataFrame) -> "StagedReader":
        """Build a reader from the ``data`` chunks of each ``path``, ordered by ``split`` and ``serial``."""
        staged_df = _stage_chunks(chunks_df)
        return cls(
            staged_df,
            _compute_offsets(
                staged_df, F.sum("n_bytes").over(Window.partitionBy("path"))
            ),
        )

    @classmethod
    def copy(cls, lines: DataFrame, path: Column) -> "StagedReader":
        """Reconstruct and stage the source files of a text DataFrame that was split on line feeds.

        Spark's text reader strips a leading UTF-8 byte-order mark and does not report a trailing line feed.
        Both are inferred from the file size. Compressed files are assumed to end in a line feed.
        """
        meta_cols = [
            F.col("_metadata.file_block_start").alias("split"),
            F.col("_metadata.file_size").alias("stored"),
        ]
        raw_df = lines.select(
            path.alias("path"), *meta_cols, F.col("value").cast("binary")
        )
        schema = "path string, split bigint, stored bigint, serial bigint, data binary"
        chunks_df = _stage_chunks(
            raw_df.mapInArrow(
                partial(_join_lines, limit=block_bytes(lines.sparkSession)), schema
            )
        )

        is_compressed = F.regexp_extract("path", r"\.\w+\z", 0).isin(
            *COMPRESSED_SUFFIXES
        )
        sizes_df = chunks_df.groupBy("path", "stored").agg(
            F.sum("n_bytes").alias("seen")
        )
        bom_df = sizes_df.where(
            ~is_compressed & (F.col("stored") > F.col("seen"))
        ).withColumns(
            {
                "split": F.lit(-1),
                "serial": F.lit(0),
                "data": F.lit(_BYTE_ORDER_MARK),
                "n_bytes": F.lit(3),
            }
        )
        chunks_df = chunks_df.unionByName(bom_df.drop("seen"))
        size = F.when(
            is_compressed, F.sum("n_bytes").over(Window.partitionBy("path"))
        ).otherwise(F.col("stored"))
        return cls(chunks_df, _compute_offsets(chunks_df, size))

    def with_sizes(self, files_df: DataFrame) -> DataFrame:
        joined_df = files_df.join(
            self.layout.select("path", "file_size").distinct(), "path", "left"
        )
        return joined_df.select(*files_df.columns, "file_size")

    def read(
        self, ranges_df: DataFrame, extractor: RangeExtractor = RangeExtractor()
    ) -> DataFrame:
        start = F.col("range.start")
        end = F.col("end")
        offset = F.col("offset")
        requested_df = self.with_sizes(ranges_df.drop("file_size")).select(
            "path",
            F.struct("*").alias("range"),
            F.least(F.col("start") + F.col("size"), "file_size").alias("end"),
        )
        chunk_pages_df = self.layout.withColumn(
            "page", _explode_pages(offset, offset + F.col("n_bytes"))
        )
        # A chunk can match a range on several pages. Keep only the first to avoid duplicates.
        overlap_start = F.greatest(start, offset)
        overlaps_df = (
            requested_df.withColumn("page", _explode_pages(start, end))
            .join(chunk_pages_df, ["path", "page"])
            .where(
                (overlap_start < F.least(end, offset + F.col("n_bytes")))
                & (_page_index(overlap_start) == F.col("page"))
            )
        )
        slices_df = overlaps_df.join(
            self.pieces.select(*_CHUNK_KEY, "data"), _CHUNK_KEY
        ).select(
            "range",
            F.struct(
                offset,
                F.substr("data", overlap_start - offset + 1, end - overlap_start).alias(
                    "data"
                ),
            ).alias("share"),
        )
        grouped_df = (
            slices_df.unionByName(
                requested_df.select("range"), allowMissingColumns=True
            )
            .groupBy("range")
            .agg(F.sort_array(F.collect_list("share"))["data"].alias("_shares"))
            .select("range.*", "_shares")
        )

        def read_range(slices: list[bytes], *inputs) -> tuple:
            return extractor.function(b"".join(slices), *inputs)

        return map_rows(
            grouped_df,
            read_range,
            ["_shares", *extractor.inputs],
            extractor.schema,
            "size",
            drop=["_shares"],
        )


RangeReader = DirectReader | StagedReader


def _stage_chunks(chunks_df: DataFrame) -> DataFrame:
    return stage_table(chunks_df.withColumn("n_bytes", F.length("data")), "file-pieces")


def _compute_offsets(chunks_df: DataFrame, file_size: Column) -> DataFrame:
    offset = F.sum("n_bytes").over(
        Window.partitionBy("path").orderBy("split", "serial")
    ) - F.col("n_bytes")
    return stage_table(
        chunks_df.select(
            *_CHUNK_KEY, "n_bytes", offset.alias("offset"), file_size.alias("file_size")
        )
    )


def _page_index(position: Column) -> Column:
    return F.floor(position / BLOCK_BYTES)


def _explode_pages(start: Column, end: Column) -> Column:
    return F.explode(F.sequence(_page_index(start), _page_index(end)))


def _join_lines(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    chunk_index = 0
    for batch in batches:
        chunks = []
        for split_key, lines in groupby(
            zip(*batch.to_pydict().values()), itemgetter(0, 1, 2)
        ):
            data = b"".join(line + b"\n" for *_, line in lines)
            for start in range(0, len(data), limit):
                chunks.append((*split_key, chunk_index, data[start : start + limit]))
                chunk_index += 1
        yield pa.record_batch(
            list(map(pa.array, zip(*chunks))),
            ["path", "split", "stored", "serial", "data"],
        )
