"""File system operations for local, HDFS and object store paths."""

import uuid
import zlib
from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

_ATTEMPT_SEPARATOR = "@"
_FINISHED_MARKER = "_finished"

# Directories recently created by this process. These are the only ones it may delete.
_created_by_process: deque[str] = deque(maxlen=20_000)


class Location:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._handle = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, so it is unambiguous across machines."""
        return self._files.makeQualified(self._handle).toUri().toASCIIString()

    @property
    def qualified(self) -> str:
        """The unescaped form of ``uri``, as expected by Hadoop and Spark SQL."""
        return self._files.makeQualified(self._handle).toString()

    @property
    def parent(self) -> "Location":
        return Location(
            self.spark, self._files.makeQualified(self._handle).getParent().toString()
        )

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._handle).getLength()

    def names(self, pattern: str = "[^._]*") -> list[str]:
        """Return the sorted entry names that match a glob, excluding hidden ones by default."""
        if not self.exists():
            return []
        # Concatenate in the JVM, since one Py4J call per name is slower than the listing itself.
        jvm = self.spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(self._entries(pattern))
        joined_paths = jvm.scala.collection.mutable.ArraySeq.make(paths).mkString("\0")
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def census(self, pattern: str) -> tuple[int, int]:
        """Return the count and a checksum of the directory entries that match a glob."""
        if not self.exists():
            return 0, 0
        entries = self.spark._jvm.scala.collection.mutable.ArraySeq.make(
            self._entries(pattern)
        )
        return entries.length(), entries.hashCode()

    def _entries(self, pattern: str):
        glob_filter = self.spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        return self._files.listStatus(self._handle, glob_filter)

    def set_modified(self, epoch_seconds: int) -> None:
        self._files.setTimes(self._handle, 1000 * epoch_seconds, -1)

    def make_folder(self) -> None:
        self._files.mkdirs(self._handle)

    def move_to(self, target: "Location", missing_ok: bool = False) -> None:
        """Rename to ``target``. ``missing_ok`` tolerates another job having moved it already."""
        try:
            if not self._files.rename(self._handle, target._handle):
                raise OSError(f"cannot move {self.path} to {target.path}")
        except (OSError, Py4JJavaError):
            if not missing_ok or self.exists():
                raise

    def read_text(self) -> str:
        stream = self._files.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._files.create(self._handle, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    @contextmanager
    def draft(self) -> Iterator["Location"]:
        """Yield a hidden staging path, then commit it to this location with a single rename.

        Readers never see a partial write. If the block fails, or another attempt commits first,
        the staging directory is deleted and nothing else is modified.
        """
        staging_dir = self.parent / f"{self._draft_prefix}{uuid.uuid4().hex}"
        try:
            yield staging_dir
            if not self.exists():
                staging_dir.move_to(self)
                _created_by_process.append(self.path)
        finally:
            staging_dir._files.delete(staging_dir._handle, True)

    def is_being_drafted(self) -> bool:
        return bool(self.parent.names(f"{self._draft_prefix}*"))

    @property
    def _draft_prefix(self) -> str:
        return f"_draft-{zlib.crc32(self._handle.getName().encode()):08x}-"

    def discard_if_own(self) -> bool:
        """Delete this directory if this process created it via ``draft``; return True if deleted."""
        return self.path in _created_by_process and self._files.delete(
            self._handle, True
        )


@contextmanager
def journal(rows: DataFrame, folder: Location, name: str) -> Iterator[DataFrame]:
    """Snapshot ``rows`` for the duration of a block of dependent writes, and yield the snapshot.

    This keeps the writes consistent even if an executor is lost between them. If the block fails,
    the snapshot stays in ``folder``, and a retry with the same ``name`` reuses it instead of its
    own rows. A snapshot left by another process is marked as finished rather than deleted.
    """
    existing = folder.names(f"{name}{_ATTEMPT_SEPARATOR}*")
    snapshot = folder / (
        existing[0] if existing else f"{name}{_ATTEMPT_SEPARATOR}{uuid.uuid4().hex}"
    )
    if not existing:
        with snapshot.draft() as staging_dir:
            rows.write.parquet(staging_dir.path)
    yield folder.spark.read.schema(rows.schema).parquet(snapshot.path)
    if not snapshot.discard_if_own():
        (snapshot / _FINISHED_MARKER).make_folder()


def is_finished(snapshot: Location) -> bool:
    return (snapshot / _FINISHED_MARKER).exists()


def list_journal_names(folder: Location, prefix: str) -> list[str]:
    """Return the names, starting with ``prefix``, of journals left behind by failed blocks."""
    return sorted(
        {
            entry.rpartition(_ATTEMPT_SEPARATOR)[0]
            for entry in folder.names(f"{prefix}*")
        }
    )
