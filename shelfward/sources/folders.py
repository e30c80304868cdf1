"""Folder utilities for any file system Spark is configured for: local, HDFS or an object store."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfward.session import get_shared_folder


class HiddenInput(ValueError):
    """Raised when an input file has a name that Spark would silently skip."""


class Folder:
    """Directory listing and small-file I/O. Table data is always read and written by Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)
        self._made = set()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        return sorted(entry.getPath().getName() for entry in self._entries())

    def subfolders(self) -> list[str]:
        """Return the sorted subfolder names."""
        return sorted(
            entry.getPath().getName()
            for entry in self._entries()
            if entry.isDirectory()
        )

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder and its subfolders."""
        return self._files.getContentSummary(self._locate()).getLength()

    def qualified(self) -> str:
        """Return the fully qualified path, as Spark reports it for input files."""
        return self._files.makeQualified(self._locate()).toString().rstrip("/")

    def has(self, name: str) -> bool:
        """Return whether a file or folder exists at this relative path."""
        return self._files.exists(self._locate(name))

    def refuse_hidden(self, pattern: str) -> None:
        """Raise :class:`HiddenInput` if a name matches the glob after a ``_`` or ``.`` prefix.

        macOS ``._NAME`` metadata files contain no data and are ignored.
        """
        matches = self._files.globStatus(self._locate(f"[_.]{pattern}")) or []
        names = [entry.getPath().getName() for entry in matches]
        if hidden := [name for name in names if not name.startswith("._")]:
            raise HiddenInput(
                f"Rename the hidden files {', '.join(hidden)} in {self.path}"
            )

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file using :meth:`create_bytes`."""
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically. The target must not already exist."""
        temp_path = self._locate(f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self._rename(temp_path, name)

    def adopt_only_file(self, source_folder: str, name: str) -> None:
        """Move the single Spark output file in ``source_folder`` into this folder as ``name``."""
        (entry,) = self._files.listStatus(self._hadoop_path(source_folder))
        if (parent := name.rpartition("/")[0]) not in self._made:
            self._files.mkdirs(self._locate(parent))
            self._made.add(parent)
        self._rename(entry.getPath(), name)

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a uniquely named subfolder and delete it when the context exits."""
        name = f"staging-{uuid.uuid4().hex}"
        self._files.mkdirs(self._locate(name))
        try:
            yield f"{self.path}/{name}"
        finally:
            self._files.delete(self._locate(name), True)

    def _entries(self):
        return self._files.listStatus(self._locate()) if self.has("") else []

    def _rename(self, source, name: str) -> None:
        target = self._locate(name)
        if self._files.exists(target) or not self._files.rename(source, target):
            raise FileExistsError(f"{self.path}/{name}")

    def _locate(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the cluster's shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def staging(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Yield a function that materializes DataFrames for reuse until the context exits.

    Unlike cached data, staged data survives executor loss, and readers fetch only the columns
    they need. The function passes its keyword arguments to the Parquet writer as options.
    """
    with Folder(spark, get_shared_folder(spark)).temporary_subfolder() as folder:
        yield lambda df, **options: _write_and_reload(
            df, f"{folder}/{uuid.uuid4().hex}", **options
        )


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize a DataFrame in the shared folder without cleanup, so lazy results stay valid."""
    return _write_and_reload(df, new_work_folder(df.sparkSession, prefix))


def _write_and_reload(df: DataFrame, path: str, **options: str) -> DataFrame:
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
