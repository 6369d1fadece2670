"""Commit protocol for writing files to exact output paths.

1. Tasks write drafts (staged files) to attempt-specific paths and emit a metadata row for each.
2. Spark commits those rows as a table, using one successful attempt per task. Drafts from failed, killed or
   duplicate attempts never appear in the table, so they are never read.
3. When several tasks wrote segments of the same file, their drafts are concatenated into a new draft. Large
   segments are staged compressed, so that a large file does not need twice its size in storage.
4. ``promote`` renames the committed drafts to their final paths.

A rename consumes its draft and is idempotent, so a stale attempt cannot overwrite a newer published file.
"""

import hashlib
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymap.schemas import to_ddl
from tallymap.session import shuffle_partitions
from tallymap.storage.files import HadoopFolder, TemporaryFolder
from tallymap.storage.folders import Folder
from tallymap.storage.ranges import BLOCK_BYTES
from tallymap.storage.row_tasks import to_record_batches, map_rows, write_noop
from tallymap.storage.scratch import stage_table
from tallymap.storage.task_files import TaskFolder

# Metadata recorded per file. Parts end on entry boundaries and can be read and verified independently.
FILE_METADATA_FIELDS = {
    "entries": "bigint",
    "size": "bigint",
    "sha256": "string",
    "parts": "array<struct<start bigint, size bigint, entries_before bigint, entries bigint, sha256 string>>",
}

_DRAFT_SCHEMA = f"draft string, {to_ddl(FILE_METADATA_FIELDS)}"

# File name suffix for a segment whose parts are compressed. Its metadata describes the compressed bytes.
_COMPRESSED_SUFFIX = "-packed"
_MIN_COMPRESSION_BYTES = 1 << 20
_LENGTH_BYTES = 8


class FileFraming(NamedTuple):
    """The text written before, between and after a file's entries."""

    opening: str = ""
    separator: str = ""
    closing: str = ""

    @property
    def empty(self) -> str:
        """The content of a file with no entries, without a blank line."""
        return self.opening.rstrip("\r\n") + (
            self.closing.lstrip("\r\n") or self.closing
        )


class Drafts:
    """A private staging directory inside ``folder`` for unpublished files. As a context manager, deleted on exit."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._place = TemporaryFolder(folder.spark, folder.path, "_drafts")

    def __enter__(self) -> "Drafts":
        return self

    def __exit__(self, *_) -> None:
        self.discard()

    def discard(self) -> None:
        self._place.remove()

    def write(
        self,
        entries: DataFrame,
        frame: FileFraming = FileFraming(),
        part_bytes: int = BLOCK_BYTES,
        publish: bool = False,
    ) -> DataFrame:
        """Stage the files and return one row per ``path`` with its complete ``draft`` and ``FILE_METADATA_FIELDS``.

        Each file contains its non-null binary ``entry`` values, ordered by ``serial``. Adjacent rows in a task with
        consecutive serials form one segment. All other columns must be functionally dependent on the path.
        With ``publish``, evaluating the result also promotes the drafts, as in ``promote``.
        """
        key_schema = entries.drop("serial", "entry").schema
        metadata_schema = StructType(
            [*key_schema, *StructType.fromDDL(f"serial bigint, {_DRAFT_SCHEMA}")]
        )
        writer = _Writer(
            self.folder.direct,
            self._place.name,
            frame,
            part_bytes,
            to_arrow_schema(metadata_schema),
        )
        if not self.folder.direct:
            drafts = self._write_through_hadoop(entries, writer, metadata_schema)
            return promote(self.folder, drafts) if publish else drafts

        segments = stage_table(
            entries.mapInArrow(writer.write_stretches, metadata_schema), "drafts"
        )
        files = segments.repartition(
            shuffle_partitions(entries.sparkSession), "path"
        ).groupBy(*key_schema.names)
        files = files.agg(
            F.collect_list(F.struct("serial", "draft", *FILE_METADATA_FIELDS)).alias(
                "stretches"
            )
        )
        finalize_file = partial(writer.finish, publish=publish)
        return map_rows(
            files,
            finalize_file,
            ["path", "stretches"],
            _DRAFT_SCHEMA,
            drop=["stretches"],
        )

    def copy(
        self,
        df: DataFrame,
        get_content: Callable[..., Iterable[bytes]],
        input_cols: Sequence[str],
    ) -> DataFrame:
        """Stage the output of ``get_content`` for each row's ``input_cols`` and add its path as ``draft``.

        Tasks need direct access to the folder. Drafts are written lazily as the rows are evaluated, and are only
        valid once those rows are committed as a table.
        """
        files = self.folder.direct
        staging_dir = self._place.name

        def write_draft(*values) -> tuple[str]:
            draft = (
                f"{staging_dir}/{TaskContext.get().taskAttemptId()}/{uuid.uuid4().hex}"
            )
            files.write(draft, get_content(*values))
            return (draft,)

        return map_rows(df, write_draft, input_cols, "draft string")

    def _write_through_hadoop(
        self, entries: DataFrame, writer: "_Writer", metadata_schema: StructType
    ) -> DataFrame:
        """Write each draft to its own directory using Spark's text writer and its commit protocol.

        The text writer appends a line separator to every row. Each file is therefore split on its last byte, which
        serves as the separator, and files with the same last byte are written together.
        """
        staged = stage_table(entries, "entries", large_rows=True)
        staging_dir = f"{self._place.name}/{uuid.uuid4().hex}"
        drafts = (
            _group_by_file(staged)
            .mapInArrow(writer.describe, metadata_schema)
            .withColumn("ending", F.col("draft"))
        )
        draft_path = F.concat(
            F.lit(f"{staging_dir}/ending-"),
            "ending",
            F.lit("/file="),
            F.sha2("path", 256),
        )
        drafts = stage_table(drafts.withColumn("draft", draft_path), "drafts")
        endings = [ending for (ending,) in drafts.select("ending").distinct().collect()]
        for ending in endings:
            matching_drafts = drafts.where(F.col("ending") == ending)
            if ending:
                matching_entries = (
                    staged
                    if len(endings) == 1
                    else staged.join(matching_drafts, "path", "semi")
                )
                _write_text(
                    matching_entries,
                    writer,
                    bytes.fromhex(ending),
                    f"{self.folder.path}/{staging_dir}/ending-{ending}",
                )
            else:
                write_noop(
                    self.folder.apply(
                        matching_drafts.select("draft"),
                        _create_empty,
                        ["draft"],
                        "created boolean",
                    )
                )
        return drafts.drop("serial", "ending")


def promote(folder: Folder, drafts: DataFrame) -> DataFrame:
    """Move each ``draft`` to its ``path`` when the returned DataFrame is evaluated.

    A missing draft must have been moved by an earlier attempt, so this fails unless the target matches ``sha256``.
    """
    promoted = folder.apply(
        drafts, _place, ["draft", "path", "sha256"], "placed boolean"
    )
    missing_draft_error = F.raise_error(F.concat(F.lit("lost the draft of "), "path"))
    return promoted.where(
        F.when(F.col("placed"), True).otherwise(missing_draft_error)
    ).drop("placed")


def try_promote(folder: Folder, drafts: DataFrame) -> DataFrame:
    """Move the drafts that still exist, adding a ``moved`` flag that is true if this attempt moved the draft."""
    return folder.apply(drafts, _move, ["draft", "path"], "moved boolean")


def _place(
    files: TaskFolder | HadoopFolder, draft: str, path: str, sha256: str
) -> tuple[bool]:
    return (files.move(draft, path) or files.digest(path) == sha256,)


def _move(files: TaskFolder | HadoopFolder, draft: str, path: str) -> tuple[bool]:
    return (files.move(draft, path),)


def _create_empty(files: HadoopFolder, draft: str) -> tuple[bool]:
    return (files.create_empty(f"{draft}/empty"),)


def _group_by_file(entries: DataFrame) -> DataFrame:
    """Repartition, sort and renumber the entries so that each file is a single segment."""
    partitioned = entries.repartition(shuffle_partitions(entries.sparkSession), "path")
    return partitioned.sortWithinPartitions("path", "serial").withColumn(
        "serial", F.monotonically_increasing_id()
    )


def _write_text(
    entries: DataFrame, writer: "_Writer", last_byte: bytes, folder: str
) -> None:
    split_files = partial(writer.cut_at, last_byte=last_byte)
    chunks = _group_by_file(entries).mapInArrow(
        split_files, "path string, number bigint, text binary"
    )
    chunks = chunks.select(
        F.sha2("path", 256).alias("file"), "number", F.col("text").cast("string")
    )
    text_writer = (
        chunks.sortWithinPartitions("file", "number")
        .drop("number")
        .write.partitionBy("file")
    )
    # The encoding only applies to the line separator, and allows it to be any byte.
    text_writer.options(maxRecordsPerFile=0, encoding="ISO-8859-1").text(
        folder, "none", last_byte.decode("latin-1")
    )


def _compress(data: bytes) -> bytes:
    return len(data).to_bytes(_LENGTH_BYTES) + pa.compress(data, "zstd", asbytes=True)


def _decompress(data: bytes) -> bytes:
    return pa.decompress(
        data[_LENGTH_BYTES:], int.from_bytes(data[:_LENGTH_BYTES]), "zstd", asbytes=True
    )


class _EntryChunk(NamedTuple):
    """The entry count and bytes of a chunk of consecutive entries."""

    entries: int
    data: bytes


class _FileMetadataAccumulator:
    """Accumulates a file's entry count, size and checksums one part at a time."""

    def __init__(self):
        self._digest = hashlib.sha256()
        self._parts = []
        self._size = 0
        self._entries = 0

    def add(self, part: _EntryChunk) -> bytes:
        entry_count, data = part
        part_metadata = {
            "start": self._size,
            "size": len(data),
            "entries_before": self._entries,
            "entries": entry_count,
        }
        self._parts.append(
            {**part_metadata, "sha256": hashlib.sha256(data).hexdigest()}
        )
        self._digest.update(data)
        self._size += len(data)
        self._entries += entry_count
        return data

    def description(self) -> tuple:
        return self._entries, self._size, self._digest.hexdigest(), self._parts


@dataclass(frozen=True)
class _Writer:
    """Executor-side write logic. A task buffers at most one part of a file at a time."""

    files: TaskFolder | None
    place: str
    frame: FileFraming
    part_bytes: int
    described: pa.Schema

    def write_stretches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        attempt_dir = f"{self.place}/{uuid.uuid4().hex}"
        segments = enumerate(self._stretches(batches))
        drafts = (
            (*key, *self._write_stretch(f"{attempt_dir}/{index}", chunks))
            for index, (key, chunks) in segments
        )
        return to_record_batches(drafts, self.described)

    def finish(self, path: str, segments: list[dict], publish: bool) -> tuple:
        """Merge a file's segments. They all arrive in one row, so input that ends early cannot truncate the file."""
        if len(segments) == 1 and not segments[0]["draft"].endswith(_COMPRESSED_SUFFIX):
            draft, entry_count, size, sha256, parts = (
                segments[0][name] for name in ("draft", *FILE_METADATA_FIELDS)
            )
        else:
            non_empty = sorted(
                (segment for segment in segments if segment["entries"]),
                key=itemgetter("serial"),
            )
            chunks = (
                chunk for segment in non_empty for chunk in self._read_runs(segment)
            )
            draft, entry_count, size, sha256, parts = self._write(
                f"{self.place}/{uuid.uuid4().hex}", self._parts(chunks)
            )
        if publish and not _place(self.files, draft, path, sha256)[0]:
            raise OSError(f"lost the draft of {path}")
        return draft, entry_count, size, sha256, parts

    def describe(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute metadata like ``write_stretches`` without writing. ``draft`` holds the last byte in hex instead."""

        def compute_metadata(chunks: Iterable[_EntryChunk]) -> tuple:
            accumulator = _FileMetadataAccumulator()
            last_byte = b""
            for part in self._parts(chunks):
                last_byte = accumulator.add(part)[-1:] or last_byte
            return last_byte.hex(), *accumulator.description()

        return to_record_batches(
            (
                (*key, *compute_metadata(chunks))
                for key, chunks in self._stretches(batches)
            ),
            self.described,
        )

    def cut_at(
        self, batches: Iterator[pa.RecordBatch], last_byte: bytes
    ) -> Iterator[pa.RecordBatch]:
        """Split each file into rows that reproduce it when ``last_byte`` is appended to every row."""
        for key, chunks in self._stretches(batches):
            path = key[self.described.get_field_index("path")]
            buffer = []
            for index, part in enumerate(self._parts(chunks)):
                text, found, remainder = part.data.rpartition(last_byte)
                if found:
                    yield pa.record_batch(
                        {
                            "path": [path],
                            "number": [index],
                            "text": [b"".join([*buffer, text])],
                        }
                    )
                    buffer = []
                buffer.append(remainder)

    def _write_stretch(self, draft: str, chunks: Iterable[_EntryChunk]) -> tuple:
        part_iter = self._parts(chunks)
        first_part = next(part_iter)
        parts = chain([first_part], part_iter)
        if len(first_part.data) < _MIN_COMPRESSION_BYTES:
            return self._write(draft, parts)
        return self._write(
            draft + _COMPRESSED_SUFFIX,
            (_EntryChunk(count, _compress(data)) for count, data in parts),
        )

    def _write(self, draft: str, parts: Iterable[_EntryChunk]) -> tuple:
        accumulator = _FileMetadataAccumulator()
        self.files.write(draft, map(accumulator.add, parts))
        return draft, *accumulator.description()

    def _parts(self, chunks: Iterable[_EntryChunk]) -> Iterator[_EntryChunk]:
        """Yield the framed file in parts, splitting only after a separator."""
        opening, separator, closing = (text.encode() for text in self.frame)
        buffer, entry_count, size = [], 0, 0
        for chunk in chunks:
            if buffer and size + len(chunk.data) > self.part_bytes:
                yield _EntryChunk(
                    entry_count, opening + separator.join(buffer) + separator
                )
                opening, buffer, entry_count, size = b"", [], 0, 0
            buffer.append(chunk.data)
            entry_count = entry_count + chunk.entries
            size = size + len(chunk.data)
        yield _EntryChunk(
            entry_count,
            (
                opening + separator.join(buffer) + closing
                if buffer
                else self.frame.empty.encode()
            ),
        )

    def _read_runs(self, segment: dict) -> Iterator[_EntryChunk]:
        """Read a segment's parts, verifying checksums and stripping the framing."""
        opening_len, separator_len, closing_len = (
            len(text.encode()) for text in self.frame
        )
        for part in segment["parts"]:
            _, data = self.files.read(segment["draft"], part["start"], part["size"])
            if hashlib.sha256(data).hexdigest() != part["sha256"]:
                raise OSError(
                    f"the draft {segment['draft']} has changed since it was written"
                )
            if segment["draft"].endswith(_COMPRESSED_SUFFIX):
                data = _decompress(data)
            prefix_len = 0 if part["start"] else opening_len
            suffix_len = closing_len if part is segment["parts"][-1] else separator_len
            yield _EntryChunk(
                part["entries"], data[prefix_len : len(data) - suffix_len]
            )

    def _stretches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[tuple, Iterator[_EntryChunk]]]:
        """Yield each segment's key (the file key plus its first serial) and its entry chunks."""
        for key, slices in groupby(self._slices(batches), itemgetter(0)):
            yield key, (chunk for _, entries in slices for chunk in self._runs(entries))

    def _slices(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[tuple, list[bytes]]]:
        key_cols = self.described.names[: self.described.get_field_index("serial") + 1]
        segment_key, expected_row = None, None
        for batch in batches:
            paths = batch["path"]
            serials = batch["serial"].to_numpy()
            is_boundary = np.asarray(pc.not_equal(paths[1:], paths[:-1])) | (
                np.diff(serials) != 1
            )
            starts = [0, *(np.flatnonzero(is_boundary) + 1).tolist()]
            entries = batch["entry"].to_numpy(zero_copy_only=False).tolist()
            first_rows = zip(*batch.select(key_cols).take(starts).to_pydict().values())
            for row, start, end in zip(first_rows, starts, [*starts[1:], len(batch)]):
                if row != expected_row:
                    segment_key = row
                expected_row = (*row[:-1], row[-1] + end - start)
                yield segment_key, [
                    entry for entry in entries[start:end] if entry is not None
                ]

    def _runs(self, entries: list[bytes]) -> Iterator[_EntryChunk]:
        if len(entries) > 1 and sum(map(len, entries)) > self.part_bytes // 4:
            yield from self._runs(entries[: len(entries) // 2])
            yield from self._runs(entries[len(entries) // 2 :])
        elif entries:
            yield _EntryChunk(len(entries), self.frame.separator.encode().join(entries))
