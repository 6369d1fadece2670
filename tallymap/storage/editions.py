"""Resumable multi-stage jobs.

An edition is one version of a job's complete output. Each stage commits its own subfolder, and the
edition is committed after the last stage. A restart with the same inputs and settings resumes the
unfinished edition and skips its committed stages. Any other run starts a new edition.
"""

import hashlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymap.session import run_concurrently
from tallymap.storage.versions import VersionStore


@dataclass(frozen=True)
class Edition:
    spark: SparkSession
    folder: str

    def stage_folder(self, stage: str) -> str:
        """Return the output folder of a completed stage."""
        return self._versions(stage).current()

    def table(self, stage: str, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.stage_folder(stage)}/{name}")

    def complete(self, stage: str, run_stage: "Stage") -> None:
        """Run a stage unless an earlier attempt already committed it."""
        versions = self._versions(stage)
        if not versions.committed():
            with versions.new() as folder:
                run_stage(self, folder)

    def _versions(self, stage: str) -> VersionStore:
        return VersionStore(self.spark, f"{self.folder}/{stage}")


Stage = Callable[[Edition, str], None]


def current_edition(spark: SparkSession, root: str) -> Edition:
    """Return the latest edition under ``root`` that completed all its stages."""
    return Edition(spark, VersionStore(spark, root).current())


def fingerprint(
    spark: SparkSession, input_paths: Sequence[str], settings: object
) -> str:
    """Hash the settings and each input file's path, size and modification time. File contents are not read."""
    listing = spark.read.format("binaryFile").load(
        list(input_paths), recursiveFileLookup=True
    )
    listing = listing.coalesce(spark.sparkContext.defaultParallelism)
    input_hash = listing.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    return hashlib.sha256(f"{input_hash} {settings!r}".encode()).hexdigest()[:12]


def run_stages(
    spark: SparkSession,
    root: str,
    label: str,
    steps: Sequence[Mapping[str, Stage]],
    stop_after: str | None = None,
) -> Edition:
    """Run ``steps`` sequentially, executing the stages within each step concurrently.

    With ``stop_after``, stop after the step containing that stage, without publishing the edition.
    """
    if stop_after is not None and not any(stop_after in step for step in steps):
        raise ValueError(f"there is no stage named {stop_after!r}")
    editions = VersionStore(spark, root)
    edition = Edition(spark, editions.begin(label=label))
    for step in steps:
        run_concurrently(
            spark, (partial(edition.complete, *stage) for stage in step.items())
        )
        if stop_after in step:
            return edition
    editions.commit(edition.folder)
    return edition
