"""Versioned outputs with atomic commits. A later run supersedes earlier versions without deleting them.

A run writes into a new numbered folder and then commits it by creating one empty marker::

    <root>/000001-5f0c2e1a/          an earlier version
    <root>/000002-91d7b3c4/          left by an interrupted run; never read
    <root>/000002-0be47a66/          the current version
    <root>/_commits/000001-5f0c2e1a
    <root>/_commits/000002-0be47a66
    <root>/CURRENT                   points to the current version, for readers that cannot list folders

Nothing is renamed, so this works on object stores as well. There is one writer per root at a
time, and cleanup of old versions is left to the storage's retention policy.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallymap.session import run_concurrently
from tallymap.storage import files


class Version(NamedTuple):
    number: int
    folder: str


class VersionStore:
    """Manages the committed versions under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def committed(self) -> list[Version]:
        names = files.list_names(self.spark, f"{self.root}/_commits")
        return sorted(
            Version(int(name.split("-")[0]), f"{self.root}/{name}") for name in names
        )

    def next_number(self) -> int:
        return max((version.number for version in self.committed()), default=0) + 1

    def current(self) -> str:
        """Return the folder of the latest committed version."""
        versions = self.committed()
        if not versions:
            raise FileNotFoundError(f"nothing has been published under {self.root}")
        return versions[-1].folder

    def begin(self, number: int | None = None, label: str | None = None) -> str:
        """Return the folder for the next version. It is new unless an uncommitted attempt used the same label."""
        number = self.next_number() if number is None else number
        return f"{self.root}/{number:06d}-{label or new_attempt_id()}"

    def commit(self, folder: str) -> None:
        name = posixpath.basename(folder)
        files.write_text(self.spark, f"{self.root}/_commits/{name}")
        files.write_text(self.spark, f"{self.root}/CURRENT", name)

    @contextmanager
    def new(self, number: int | None = None, label: str | None = None) -> Iterator[str]:
        """Yield a folder to write into, and commit it if the block exits without an exception."""
        folder = self.begin(number, label)
        yield folder
        self.commit(folder)


class WriterFencedError(RuntimeError):
    """Raised when a writer has been fenced by a newer writer."""


class Fence:
    """A fencing token, valid until another writer acquires one. Unlike a lock, it needs no cleanup after a crash.

    A writer commits a record, checks its fence, and only then acts on the record. Either that check fails, or any
    later writer sees the record. The ``label`` of a later writer sorts after those of all earlier ones.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._writers = VersionStore(spark, root)
        self._own = self._writers.begin()
        self._writers.commit(self._own)
        self.label = posixpath.basename(self._own)

    def check(self) -> None:
        if (latest := self._writers.current()) != self._own:
            raise WriterFencedError(
                f"the writer {self.label} was overtaken by {latest}"
            )


def new_attempt_id() -> str:
    return uuid.uuid4().hex[:8]


def write_table(
    rows: DataFrame, path: str, *partition_by: str, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` as Parquet to a path that does not exist yet, and read them back."""
    rows.write.partitionBy(*partition_by).parquet(path, compression=compression)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_tables(
    folder: str, compression: str | None = None, /, **tables: DataFrame
) -> dict[str, DataFrame]:
    """Write ``tables`` concurrently with ``write_table``, each to ``<folder>/<name>``."""
    spark = next(iter(tables.values())).sparkSession
    writes = (
        partial(write_table, df, f"{folder}/{name}", compression=compression)
        for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, writes)))


def publish(root: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Commit ``tables`` atomically as the next version under ``root``, and read them back."""
    with VersionStore(next(iter(tables.values())).sparkSession, root).new() as folder:
        return write_tables(folder, **tables)


def read_published(spark: SparkSession, root: str, table_name: str) -> DataFrame:
    """Read one table from the current version under ``root``."""
    return spark.read.parquet(f"{VersionStore(spark, root).current()}/{table_name}")
