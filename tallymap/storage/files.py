"""Small file operations on the Hadoop file system that the Spark session is configured for."""

import uuid
from contextlib import closing, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Sentinel returned instead of a file size when the path is a folder.
IS_FOLDER = -1


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, which resolves identically on every node."""
    filesystem, hadoop_path = _locate(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def resolve_path(spark: SparkSession, path: str) -> str:
    """Return the underlying storage URI of an existing path, resolving any mount points."""
    filesystem, hadoop_path = _locate(spark, path)
    return filesystem.resolvePath(hadoop_path).toUri().toASCIIString()


def mount(spark: SparkSession, folder: str) -> str:
    """Mount ``folder`` in a new client-side mount table, and return its ``viewfs`` URI."""
    mount_table = f"tallymap-{uuid.uuid4().hex[:12]}"
    make_folder(spark, folder)
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./mounted", qualify_path(spark, folder)
    )
    return f"viewfs://{mount_table}/mounted"


def get_hadoop_setting(spark: SparkSession, name: str) -> str | None:
    """Return a Hadoop configuration value, or None if it is unset."""
    return spark._jsc.hadoopConfiguration().get(name)


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _locate(spark, path)
    return filesystem.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly under ``folder``, or an empty list if it does not exist."""
    filesystem, hadoop_path = _locate(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    filesystem, hadoop_path = _locate(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = _locate(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    filesystem, hadoop_path = _locate(spark, path)
    with closing(filesystem.create(hadoop_path)) as stream:
        stream.write(bytearray(text.encode()))


def make_folder(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = _locate(spark, path)
    filesystem.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    filesystem, source_path = _locate(spark, source)
    if not filesystem.rename(source_path, _locate(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


class TemporaryFolder:
    """A folder with a unique ``name``, created under ``parent``."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._filesystem, self._location = _locate(spark, self.path)
        self._filesystem.mkdirs(self._location)

    def remove(self) -> None:
        self._filesystem.delete(self._location, True)


class HadoopFolder:
    """Hadoop implementation of the ``TaskFolder`` file management and lookup operations, for driver threads."""

    def __init__(self, spark: SparkSession, root: str):
        hadoop = spark._jvm.org.apache.hadoop.fs
        self.root = root
        self._path = hadoop.Path
        self._rename = hadoop.FileUtil.rename
        self._filesystem, _ = _locate(spark, root)
        self._sha256 = spark._jvm.org.apache.commons.codec.digest.DigestUtils.sha256Hex
        self._overwrite = spark.sparkContext._gateway.new_array(
            hadoop.Options.Rename, 1
        )
        self._overwrite[0] = hadoop.Options.Rename.OVERWRITE

    def size(self, path: str) -> int | None:
        hadoop_path = self._path(f"{self.root}/{path}")
        if not self._filesystem.exists(hadoop_path):
            return None
        status = self._filesystem.getFileStatus(hadoop_path)
        return IS_FOLDER if status.isDirectory() else status.getLen()

    def digest(self, path: str) -> str | None:
        if self.size(path) in (None, IS_FOLDER):
            return None
        with closing(
            self._filesystem.open(self._path(f"{self.root}/{path}"))
        ) as stream:
            return self._sha256(stream)

    def create_empty(self, path: str) -> bool:
        return self._filesystem.createNewFile(self._path(f"{self.root}/{path}"))

    def move(self, source: str, target: str) -> bool:
        """Move the single file in the Spark output folder ``source`` to ``target``. Return False if it is missing."""
        source_dir, target_path = (
            self._path(f"{self.root}/{path}") for path in (source, target)
        )
        if not self._filesystem.exists(source_dir) or not (
            statuses := self._filesystem.listStatus(source_dir)
        ):
            return False
        try:
            self._filesystem.mkdirs(target_path.getParent())
            self._replace(statuses[0].getPath(), target_path)
        except Py4JJavaError as error:
            raise OSError(
                f"cannot create {self.root}/{target}: {error.java_exception}"
            ) from error
        return True

    def remove(self, path: str) -> None:
        self._filesystem.delete(self._path(f"{self.root}/{path}"), False)

    def _replace(self, source_path, target_path) -> None:
        """Try a plain rename, falling back to an explicit overwrite for file systems that require it."""
        with suppress(Py4JJavaError):
            if self._filesystem.rename(source_path, target_path):
                return
        self._rename(self._filesystem, source_path, target_path, self._overwrite)
