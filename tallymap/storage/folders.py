"""Parallel operations on the files of a folder, on any storage that the cluster can access."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymap.storage import files
from tallymap.storage.ranges import DirectReader, RangeReader, StagedReader
from tallymap.storage.row_tasks import map_rows
from tallymap.storage.scratch import scratch_folder
from tallymap.storage.task_files import task_folder

_THREADS = 32
_CHUNK_ROWS = 50_000


class Folder:
    """An existing folder. Tasks access it through ``direct``, which is None if only Hadoop can open it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.direct = task_folder(spark, path)

    @classmethod
    def make(cls, spark: SparkSession, path: str) -> "Folder":
        files.make_folder(spark, path)
        return cls(spark, path)

    def reader(self) -> RangeReader:
        """Return a byte-range reader. Create a new one after files have changed."""
        if self.direct:
            return DirectReader(self.direct)
        lines = self.spark.read.text(self.path, lineSep="\n", recursiveFileLookup=True)
        return StagedReader.copy(lines, self._own_path())

    def draft_reader(self, drafts_df: DataFrame) -> RangeReader:
        """Return a ``reader`` for one write's draft files. For Spark-written files, ``draft`` is the parent folder."""
        if self.direct:
            return self.reader()
        draft_dirs = (
            f"{self.path}/{prefix}"
            for (prefix,) in drafts_df.select(F.substring_index("draft", "/", 2)).take(
                1
            )
        )
        text_reader = self.spark.read.options(
            lineSep="\n", recursiveFileLookup=True, ignoreCorruptFiles=True
        )
        lines = text_reader.text(
            [
                draft_dir
                for draft_dir in draft_dirs
                if files.exists(self.spark, draft_dir)
            ]
        )
        return StagedReader.copy(
            lines, F.regexp_replace(self._own_path(), r"/[^/]*\z", "")
        )

    def apply(
        self,
        df: DataFrame,
        action: Callable[..., tuple],
        input_cols: Sequence[str],
        schema: str,
    ) -> DataFrame:
        """Call ``action(folder, *values)`` with each row's ``input_cols`` and append the results as ``schema``.

        The action is only guaranteed to have run once the result is computed. It may look up, move and remove
        files, and must be idempotent. It runs in tasks if they have direct access, and otherwise in driver
        threads, as in Hadoop's own committers.
        """
        if self.direct:
            return map_rows(df, partial(action, self.direct), input_cols, schema)
        run_action = partial(action, files.HadoopFolder(self.spark, self.path))
        out_schema = StructType([*df.schema, *StructType.fromDDL(schema)])
        out_dir = scratch_folder(self.spark, "files")
        files.make_folder(self.spark, out_dir)
        with ThreadPoolExecutor(_THREADS) as pool:
            for chunk in batched(
                df.toLocalIterator(prefetchPartitions=True), _CHUNK_ROWS
            ):
                results = list(
                    pool.map(
                        lambda row: (
                            *row,
                            *run_action(*(row[name] for name in input_cols)),
                        ),
                        chunk,
                    )
                )
                self.spark.createDataFrame(results, out_schema).write.parquet(
                    out_dir, mode="append"
                )
        return self.spark.read.schema(out_schema).parquet(out_dir)

    def _own_path(self) -> Column:
        return relative_path(
            F.col("_metadata.file_path"), files.qualify_path(self.spark, self.path)
        )


def relative_path(uri: Column, root: str) -> Column:
    """Return the URL-decoded path of a file's ``uri`` relative to the URI ``root``."""
    full_path, root_path = (
        F.url_decode(
            F.replace(F.parse_url(uri_col, F.lit("PATH")), F.lit("+"), F.lit("%2B"))
        )
        for uri_col in (uri, F.lit(root.rstrip("/")))
    )
    return F.substr(full_path, F.length(root_path) + 2)
