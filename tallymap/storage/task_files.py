"""Direct file access from Spark tasks through PyArrow.

Hadoop and PyArrow often use different URIs for the same storage. A ``viewfs`` path is resolved to
its underlying storage, and an ``s3a`` bucket is opened with the cluster's Hadoop configuration.
"""

import codecs
import gzip
import hashlib
import posixpath
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from tallymap.storage import files

# Set this to false if the executors' Python workers are not allowed to access storage directly.
DIRECT_ACCESS_SETTING = "spark.tallymap.directFileAccess"

GZIP = ".gz"
# Reading a range of a gzip file means decompressing everything before it, which is only efficient up to this size.
MAX_DECOMPRESSED_BYTES = 16 << 20

# Maps settings under ``fs.s3a`` to PyArrow option names.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "assumed.role.arn": "role_arn",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}


class TaskFolder:
    """Provides access to a folder's files by relative path. Serializable, so it can be sent to tasks."""

    def __init__(self, filesystem: fs.FileSystem, root: str):
        self.filesystem = filesystem
        self.root = root.rstrip("/")
        self._known_folders = set()

    def size(self, path: str) -> int | None:
        """Return the file size in bytes, ``files.IS_FOLDER`` for a folder, or None if the path does not exist."""
        info = self.filesystem.get_file_info(f"{self.root}/{path}")
        return files.IS_FOLDER if info.type == fs.FileType.Directory else info.size

    def entries(self, path: str) -> Iterator[tuple[str, int]]:
        """Yield the name and ``size`` of each file and folder directly under ``path``."""
        for info in self.filesystem.get_file_info(
            fs.FileSelector(f"{self.root}/{path}")
        ):
            if info.type in (fs.FileType.File, fs.FileType.Directory):
                yield info.base_name, info.size if info.is_file else files.IS_FOLDER

    def digest(self, path: str) -> str | None:
        """Return the file's SHA-256 digest, or None if ``path`` is not a file."""
        if self.size(path) in (None, files.IS_FOLDER):
            return None
        with self.filesystem.open_input_stream(
            f"{self.root}/{path}", compression=None
        ) as stream:
            return hashlib.file_digest(stream, "sha256").hexdigest()

    def read(self, path: str, start: int, size: int) -> tuple[int | None, bytes]:
        """Return the file size (None if the file is missing) and the byte range, truncated at end of file."""
        try:
            with self.filesystem.open_input_file(f"{self.root}/{path}") as file:
                read_size = min(size, file.size() - start)
                return file.size(), (
                    file.read_at(read_size, start) if read_size > 0 else b""
                )
        except FileNotFoundError:
            return None, b""

    def write(self, path: str, chunks: Iterable[bytes]) -> None:
        """Write ``chunks`` to ``path``. Not atomic: a failed task leaves a partial file."""
        self._make_room(path)
        with self.filesystem.open_output_stream(
            f"{self.root}/{path}", compression=None
        ) as stream:
            for chunk in chunks:
                stream.write(chunk)

    def move(self, source: str, target: str) -> bool:
        """Move ``source`` to ``target``, replacing it atomically. Return False if ``source`` is missing."""
        try:
            self._make_room(target)
            self.filesystem.move(f"{self.root}/{source}", f"{self.root}/{target}")
        except OSError as error:
            if self.size(source) is None:
                return False
            raise OSError(f"cannot create {self.root}/{target}: {error}") from error
        return True

    def remove(self, path: str) -> None:
        self.filesystem.delete_file(f"{self.root}/{path}")

    def _make_room(self, path: str) -> None:
        parent = posixpath.dirname(f"{self.root}/{path}")
        if parent not in self._known_folders:
            self.filesystem.create_dir(parent)
            self._known_folders.add(parent)


class DecompressingFolder(TaskFolder):
    """Reads gzip files consistently with Spark's text reader: no byte-order mark, and a trailing line feed.

    Decompression stops just past ``MAX_DECOMPRESSED_BYTES``, so ``size`` is not exact for larger gzip files.
    """

    def size(self, path: str) -> int | None:
        return self.read(path, 0, 0)[0] if path.endswith(GZIP) else super().size(path)

    def read(self, path: str, start: int, size: int) -> tuple[int | None, bytes]:
        if not path.endswith(GZIP):
            return super().read(path, start, size)
        try:
            with self.filesystem.open_input_file(
                f"{self.root}/{path}"
            ) as file, gzip.open(file) as stream:
                data = stream.read(
                    len(codecs.BOM_UTF8) + MAX_DECOMPRESSED_BYTES + 1
                ).removeprefix(codecs.BOM_UTF8)
        except FileNotFoundError:
            return None, b""
        if data and not data.endswith(b"\n"):
            data += b"\n"
        return len(data), data[start : start + size]


def task_folder(spark: SparkSession, folder: str) -> TaskFolder | None:
    """Return a ``TaskFolder`` for an existing folder, or None if it is only accessible through Hadoop."""
    if spark.conf.get(DIRECT_ACCESS_SETTING, "true").lower() == "false":
        return None
    uri = files.resolve_path(spark, folder)
    parsed_uri = urlsplit(uri)
    try:
        if parsed_uri.scheme == "s3a":
            options = s3_options(
                parsed_uri.netloc, lambda name: files.get_hadoop_setting(spark, name)
            )
            direct_folder = TaskFolder(
                fs.S3FileSystem(**options), parsed_uri.netloc + unquote(parsed_uri.path)
            )
        else:
            direct_folder = TaskFolder(*fs.FileSystem.from_uri(uri))
        return direct_folder if direct_folder.size("") == files.IS_FOLDER else None
    except (pa.ArrowException, OSError, ValueError):
        return None


def s3_options(bucket: str, get_setting: Callable[[str], str | None]) -> dict[str, str]:
    """Translate Hadoop S3A settings into PyArrow options. Per-bucket settings take precedence."""

    def resolve_setting(name: str) -> str | None:
        return get_setting(f"fs.s3a.bucket.{bucket}.{name}") or get_setting(
            f"fs.s3a.{name}"
        )

    options = {
        option: resolve_setting(name)
        for name, option in _S3_OPTIONS.items()
        if resolve_setting(name)
    }
    return {
        **options,
        "scheme": (
            "http" if resolve_setting("connection.ssl.enabled") == "false" else "https"
        ),
    }
