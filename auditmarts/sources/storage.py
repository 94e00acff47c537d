"""Helpers for small files and scratch folders on the cluster's shared file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A path on any Hadoop file system. Reads and writes small control files only, never table data."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._files.makeQualified(self._path).depth()

    def parent(self) -> "Location":
        return Location(
            self.spark, self._files.makeQualified(self._path).getParent().toString()
        )

    def children(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if the path is missing or is a file."""
        entries = (
            self._files.listStatus(self._path)
            if self._files.isDirectory(self._path)
            else ()
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not exist."""
        self._files.mkdirs(target.parent()._path)
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"can't move {self.uri} to {target.uri}")

    def last_match(self, glob: str) -> "Location | None":
        """Return the lexicographically last child matching ``glob``, or ``None`` if nothing matches."""
        matches = self._files.globStatus((self / glob)._path)
        return self / matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create(text.encode("utf-8"))

    def create(self, content: bytes) -> None:
        """Create the file atomically; raise ``FileExistsError`` if it already exists."""
        temp_file = Location(self.spark, f"{self.uri}.{uuid.uuid4().hex}.pending")
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_file._path, self._path):
            self._files.delete(temp_file._path, False)
            raise FileExistsError(self.uri)


class ManagedFolder(Location):
    """A folder with a unique random name. It is the only kind of path the library ever removes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{str(parent).rstrip('/')}/{self.name}")

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names; only a local session may do without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="auditmarts-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder on shared storage that is removed when the application exits."""
    folder = ManagedFolder(spark, get_shared_folder(spark), label)
    folder.remove_at_exit()
    return folder.uri


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared storage once and return a DataFrame that reads them back.

    This truncates the lineage in a way that survives executor loss, and unlike a checkpoint it gives downstream
    plans column pruning and accurate size statistics.
    """
    return _write_and_read(
        rows, f"{create_scratch_folder(rows.sparkSession, label)}/rows"
    )


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield an unused path on shared storage, and remove it and its contents when the ``with`` block exits."""
    folder = ManagedFolder(spark, get_shared_folder(spark), label)
    try:
        yield folder.uri
    finally:
        folder.remove()


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but clean up when the ``with`` block exits. Use this in long-running applications."""
    with temporary_folder(rows.sparkSession, label) as folder:
        yield _write_and_read(rows, folder)


def _write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
